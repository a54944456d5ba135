"""Merit and error streak per counterparty as keyed streaming state.

``applyInPandasWithState`` keeps, per exact counterparty name, the entity id
(first ``seq`` seen), merit, current streak and last applied ``seq`` in Spark's
state store.  Each micro-batch touches only the counterparties it carries.
Rows at or below the last applied ``seq`` are re-deliveries and are skipped, so
a stop and restart (state restored from the checkpoint) applies every scan
once.  No timeout is set: a counterparty's streak must survive any pause.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyframe.functions import policy
from tallyframe.operators.merit import STREAK_PENALTY_BY_POSITION
from tallyframe.sources.payloads import EXTRACTIONS_SCHEMA, decode
from tallyframe.streaming.state import stream_settings

STATE = T.StructType([
    T.StructField("entity_id", T.LongType()), T.StructField("merit", T.LongType()),
    T.StructField("streak", T.LongType()), T.StructField("last_seq", T.LongType())])

# One schema for both outputs: kind 'event' rows are merit events, kind 'entity'
# rows are the counterparty's state after the micro-batch.
OUTPUT = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("entity_name", T.StringType()),
    T.StructField("entity_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("step", T.IntegerType()), T.StructField("change", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("merit", T.LongType()), T.StructField("streak", T.LongType())])


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (name,) = key
    entity_id, merit, streak, last_seq = state.get if state.exists else (
        None, policy.START_MERIT, policy.START_STREAK, None)
    # One micro-batch's scans of one counterparty: bounded by the trigger size.
    rows = pd.concat(list(batches)).drop_duplicates("seq").sort_values("seq")
    if last_seq is not None:
        rows = rows[rows["seq"] > last_seq]
    out = []
    for seq, is_error, at in zip(rows["seq"].tolist(), rows["is_error"].tolist(),
                                 rows["processed_at"].tolist()):
        if entity_id is None:
            entity_id = seq
        if is_error:
            streak += 1
            change = -STREAK_PENALTY_BY_POSITION[min(streak, len(STREAK_PENALTY_BY_POSITION)) - 1]
            merit += change
            out.append(("event", name, entity_id, seq, policy.STEP_STREAK, change,
                        f"{policy.STREAK_REASON_PREFIX}{streak})", at, None, None))
        else:
            streak = 0
        merit += policy.REWARD
        out.append(("event", name, entity_id, seq, policy.STEP_REWARD, policy.REWARD,
                    policy.REWARD_REASON, at, None, None))
        last_seq = seq
    if out:
        state.update((entity_id, merit, streak, last_seq))
        out.append(("entity", name, entity_id, last_seq, None, None, None, None, merit, streak))
    frame = pd.DataFrame(out, columns=OUTPUT.fieldNames())
    for c in ("entity_id", "seq", "change", "merit", "streak"):
        frame[c] = frame[c].astype("Int64")
    frame["step"] = frame["step"].astype("Int32")
    yield frame


def scans(responses: DataFrame) -> DataFrame:
    """Parsed scans of a (streaming) response DataFrame: the input of the merit state."""
    from tallyframe.functions import names
    d = decode(responses).filter(F.col("outcome") == F.lit(policy.PARSED))
    return d.select(
        "seq", "processed_at",
        names.entity_name(F.col("vendor_name"), F.col("client_name")).alias("entity_name"),
        (F.coalesce(F.col("confidence_score"), F.lit(float(policy.ABSENT_CONFIDENCE)))
         < F.lit(float(policy.CONFIDENCE_THRESHOLD))).alias("is_error"))


def start(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str,
          files_per_batch: int = 1, available_now: bool = True):
    """Stream responses from ``input_dir`` into merit events and entity states (Parquet, exactly once)."""
    responses = (spark.readStream.schema(EXTRACTIONS_SCHEMA)
                 .option("maxFilesPerTrigger", files_per_batch).parquet(input_dir))
    out = scans(responses).groupBy("entity_name").applyInPandasWithState(
        _update, OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)
    writer = (out.writeStream.format("parquet").option("path", output_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with stream_settings(spark):
        return writer.start()


def result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Latest state per counterparty: entity_id, name, merit, streak."""
    rows = spark.read.schema(OUTPUT).parquet(output_dir).filter(F.col("kind") == F.lit("entity"))
    latest = rows.groupBy("entity_name").agg(F.max_by(F.struct("entity_id", "merit", "streak"), "seq").alias("s"))
    return latest.select(F.col("s.entity_id").alias("entity_id"), F.col("entity_name").alias("name"),
                         F.col("s.merit").alias("merit"), F.col("s.streak").alias("streak"))
