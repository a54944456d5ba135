"""Quality measurements against plain Python; policies and ablations against recounts."""

import random
import re
from collections import Counter

from tallyframe.llm.quality_rules import MEASURES, POLICIES, RULES, ablation, passes, rule_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines),
            len(lines) - len(set(lines)), len(covered))


def made_up_texts():
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "one", "\n\na b\r\na b\r\n a b\n", "é𝄞 # <b> " * 30, "a " * 8, "a " * 9, "x " * 20000,
             "one two three four five six seven eight nine " * 2, "    x\x85y \x1c z"]
    for _ in range(60):
        line = " ".join(rng.choices(["the", "cat", "sat", "a|b", "mat."], k=rng.randint(5, 15)))
        texts.append("\n".join(rng.choice([line, " ".join(rng.choices("abcdefgh", k=12))]) for _ in range(rng.randint(1, 9))))
    return texts


def test_measures_policies_and_ablation(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS n_words", "1 AS failures")
    ledger = rule_ledger(docs).cache()
    rows = {r.doc_id: r for r in ledger.withColumn("kept", passes("v1")).collect()}
    failing, only = Counter(), Counter()
    for i, text in enumerate(texts):
        measured = dict(zip(MEASURES, plain_measures(text)))
        assert {m: rows[i][m] for m in MEASURES} == measured, repr(text)[:80]
        fails = [name for name, rule in RULES.items() if rule(measured)]
        assert rows[i].failures == sum(1 << list(RULES).index(f) for f in fails)
        assert rows[i].kept == (not fails)
        failing.update(fails)
        only.update(fails if len(fails) == 1 else [])
    assert {r.rule: (r.failing, r.only) for r in ablation(ledger).collect()} == {r: (failing[r], only[r]) for r in POLICIES["v1"]}


def test_empty_table(spark):
    assert rule_ledger(spark.createDataFrame([], "doc_id long, text string")).collect() == []
