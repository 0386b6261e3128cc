"""Send campaign messages to a stream of audience rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from porchlight.delivery.sending import recover_ledger, send_and_record
from porchlight.delivery.settings import Sender
from porchlight.frames import conform_to_schema, collect_distinct_dates
from porchlight.functions.responses import SENT, SUPPRESSED
from porchlight.operators.audience import renter_ids
from porchlight.operators.batching import (
    assign_batches,
    deduplicate_recipients,
    exclude_already_sent,
)
from porchlight.operators.joins import join_lookup
from porchlight.scratch import materialize
from porchlight.sources.campaign import Campaign
from porchlight.sources.ledger import LEDGER
from porchlight.sources.tables import append_to, date_partitioned_writer
from porchlight.streaming.runner import for_each_batch


def start_delivery_stream(
    snapshot_rows: DataFrame,
    read_suppressions: Callable[[], DataFrame],
    campaign: Campaign,
    sender: Sender,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that messages each renter once per ``run_date``, unless they have opted out.

    The suppression list is reloaded for every micro-batch. The ledger is the only state:
    recipients recorded as sent or suppressed are skipped, including after a restart.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = f"stream-{batch_id}"
        run_dates = collect_distinct_dates(batch)
        processed = campaign.read_ledger(run_dates).filter(
            col("outcome").isin(SENT, SUPPRESSED)
        )
        unprocessed = exclude_already_sent(deduplicate_recipients(batch), processed)
        opt_outs = renter_ids(read_suppressions()).withColumn(
            "outcome", lit(SUPPRESSED)
        )
        pending = materialize(join_lookup(unprocessed, opt_outs, "renter_id", "left"))

        suppressed = pending.filter(isnotnull("outcome"))
        ledger_rows = conform_to_schema(
            suppressed, LEDGER, campaign_id=campaign.campaign_id, run_id=run_id
        )
        append_to(
            date_partitioned_writer(ledger_rows, "run_date"), campaign.ledger_path
        )
        eligible = pending.filter(isnull("outcome")).drop("outcome")
        batches = assign_batches(eligible, sender.batch_size, per_day=True)
        send_and_record(batches, campaign, sender, run_id)

    recover_ledger(campaign)
    return for_each_batch(
        snapshot_rows, process_batch, f"{campaign.root}/stream", interval
    )
