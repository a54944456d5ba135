"""Secret scans: spans, what a second scan reads, and redaction.  All credentials here are made up for the tests."""

import hashlib
import re

import pytest

from tallyframe.llm import secret_scan as ss
from tallyframe.llm.storage import new_folder

TEXTS = [
    None, "", "nothing here", "é PASSWORD = 'hunter22' and 𝄞 token:abc",
    "secret: token=abcdefgh; secret: token : abcdefgh", "key AKIA" + "Q" * 16 + " AKIASHORT",
    "x" + "0123456789abcdef" * 2 + "xyz", "api_key=" + "deadbeef" * 4, "apikey\"  :  \"a.b-c_d=\" passwd=12345",
    "-----BEGIN RSA PRIVATE KEY-----",
]


def plain_spans(text):
    """The rules by matching everything first and dropping short matches afterwards."""
    rules = [("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    spans = [(m.start(), i, kind, m.end()) for i, (kind, rule, group, least) in enumerate(rules)
             for m in re.finditer(rule, text or "") if len(m.group(group)) >= least]
    return [(k, s, e) for s, _, k, e in sorted(spans)]


def test_spans_and_incremental_scan(spark):
    folder = new_folder(spark, "ledger")
    rows = [(i, t, "b") for i, t in enumerate(TEXTS)] + [(i + 100, t, "b") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "path long, text string, blob string")
    got = {r.path: [tuple(s) for s in r.secrets] for r in ss.scan_versions(docs, folder).collect()}
    for i, text in enumerate(TEXTS):
        assert [s for s in got[i] if s[0] != "private_key"] == plain_spans(text)
        assert got[i] == got[i + 100]
    assert got[9] == [("private_key", 0, 31)]
    ledger = spark.read.parquet(f"{folder}/rules={ss.RULES_VERSION}")
    assert ledger.count() == len(TEXTS) - 1  # null and empty are one content
    again = docs.union(spark.createDataFrame([(500, "token = newnewnew", "b")], docs.schema))
    assert [tuple(s) for r in ss.scan_versions(again, folder).filter("path = 500").collect() for s in r.secrets] == [("assign", 0, 17)]
    assert ledger.sparkSession.read.parquet(f"{folder}/rules={ss.RULES_VERSION}").count() == len(TEXTS)


def test_redaction_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a token=" + "ab12" * 8 + " z"), (2, None)], "path long, text string")
    rows = ss.redacted(ss.scan_versions(docs, new_folder(spark, "ledger"))).orderBy("path").collect()
    assert [r.text for r in rows] == ["a [assign] z", None]
    assert ss.scan_versions(docs.limit(0), new_folder(spark, "ledger")).collect() == []


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\\n", " ", "\n    ", '\\n"\n+ "', "\n> "])
@pytest.mark.parametrize("head", [[], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]])
def test_private_keys_are_covered_to_their_end(line_end, head):
    # made up for the test: no real key
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = [begin, *head, "MIIE" + "aB3/" * 15, "+x/Y" * 16, "Zm9v+w=="]
    whole, cut = line_end.join([*lines, end]), line_end.join(lines)
    for key in (whole, cut):
        text = f"é before {key}\n\nIt goes on here. {key}"
        spans = [s for s in ss.secret_spans(text) if s["kind"] == "private_key"]
        assert [text[s["start"]:s["end"]] for s in spans] == [key, key]
        assert ss._replace(text, ss.secret_spans(text)) == "é before [private_key]\n\nIt goes on here. [private_key]"


def test_a_private_key_line_alone_takes_no_prose():
    begin = "-----BEGIN PRIVATE KEY-----"
    for rest in ("", " is the first line of a key.", "\nThe file starts so.", "`, then base64 follows", "\n-----BEGIN CERTIFICATE-----",
                 " так начинается\nключ Python\n", "\n\nRegards\n"):
        assert ss.secret_spans(begin + rest) == [{"kind": "private_key", "start": 0, "end": len(begin)}]


def test_report_over_documents(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    rows = ss.document_secrets(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len(texts) and any(r.spans for r in rows)
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        joined = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == kind for k, _, _ in spans) for kind in ss.BASE_KINDS)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
