"""The alert branch of the direct job: sentiment per topic and hour, and the alerts it raises.

Each micro-batch stores what it changes in the counts of its terms and hours. Then only the
hours that these changes can affect are compared anew. Counts and messages sent are tables, so
they survive a restart, and a retried batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from postpulse.operators.alerts import ALERT_FROM, ALERTS_CHANNEL, HOURS_BEFORE, alert_messages, sentiment_shifts, term_hours
from postpulse.streaming.tables import BatchTables

TERM_HOUR = [StructField("term_id", IntegerType()), StructField("hour", TimestampType())]
COUNTS = StructType([*TERM_HOUR, StructField("n_posts", LongType()), StructField("n_negative", LongType())])
MESSAGES = StructType([StructField("channel", StringType()), *TERM_HOUR, StructField("payload", StringType())])


class AlertStore:
    def __init__(self, spark: SparkSession, root: str, alert_from: float = ALERT_FROM, channel: str = ALERTS_CHANNEL):
        self.tables = BatchTables(spark, root)
        self.alert_from, self.channel = alert_from, channel

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Count a batch's enriched posts (with the column sign), and send the alerts that they raise.

        A term and hour gets one message, when its counts first call for it. Late posts may
        raise an alert later, but don't take a message back.
        """
        self.tables.write("term_hours", term_hours(changes).select(*COUNTS.fieldNames()), batch_id, ["hour"])
        batch = self.tables.read_batch("term_hours", COUNTS, batch_id)
        first, last = batch.agg(F.min(F.unix_seconds("hour")), F.max(F.unix_seconds("hour"))).first()
        if first is None:
            self.tables.write("alerts", batch.sparkSession.createDataFrame([], MESSAGES), batch_id)
            return
        day = 3600 * HOURS_BEFORE
        since, until = (F.timestamp_seconds(F.lit(s)) for s in (first, last + day))
        in_reach = F.col("hour").between(since, until)
        needed = F.col("hour").between(F.timestamp_seconds(F.lit(first - day)), until)
        hours = self.tables.read("term_hours", COUNTS, before=batch_id + 1).where(needed)
        sent = self.tables.read("alerts", MESSAGES, before=batch_id).where(in_reach).select("term_id", "hour")
        raised = alert_messages(sentiment_shifts(hours, self.alert_from).where(in_reach), self.channel)
        self.tables.write("alerts", raised.join(sent, ["term_id", "hour"], "left_anti").select(*MESSAGES.fieldNames()), batch_id, ["hour"])

    def compact(self) -> None:
        """Merge the finished batches of both tables."""
        self.tables.compact("term_hours", COUNTS, ["hour"])
        self.tables.compact("alerts", MESSAGES, ["hour"])

    def shifts(self) -> DataFrame:
        """Every term and hour so far, compared with the day before."""
        return sentiment_shifts(self.tables.read("term_hours", COUNTS), self.alert_from)

    def messages(self) -> DataFrame:
        return self.tables.read("alerts", MESSAGES).drop("batch_id")
