"""The append-only run log: one summary row per completed run."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from porchlight.frames import conform_to_schema
from porchlight.schemas import BIGINT, DATE, DOUBLE, STRING, columns
from porchlight.sources.tables import append_to, scan_table

# ``total_skipped`` is reported by the provider and is included in ``total_sent``. ``already_sent``
# counts recipients that the run did not submit to the provider at all.
RUN_LOG = columns(
    campaign_id=STRING,
    run_id=STRING,
    run_date=DATE,
    audience_size=BIGINT,
    ratio=DOUBLE,
    z_score=DOUBLE,
    gate_status=STRING,
    batches=BIGINT,
    calls=BIGINT,
    rate_limit_hits=BIGINT,
    total_sent=BIGINT,
    total_failed=BIGINT,
    total_skipped=BIGINT,
    already_sent=BIGINT,
    elapsed_seconds=DOUBLE,
    append_id=STRING,
)


def append_run_log(summaries: DataFrame, path: str, **constants: object) -> DataFrame:
    """Append run summaries and return the stored rows. Write errors propagate to the caller.

    ``constants`` are added as literal columns, and any remaining missing columns are set to null.
    """
    append_id = uuid.uuid4().hex
    append_to(
        conform_to_schema(summaries, RUN_LOG, append_id=append_id, **constants).write,
        path,
    )
    run_log_df = scan_table(summaries.sparkSession, path, RUN_LOG)
    return run_log_df.filter(col("append_id") == append_id).drop("append_id")
