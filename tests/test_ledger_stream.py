"""The ledger stream after a stop during its first copy, and after a restart."""

import os

from quarry.plans import ledger as plans
from quarry.plans.chain import TRANSFER_TOPIC
from quarry.streaming import ledger as live


def test_stop_during_the_first_copy(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stored, logs = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("transfers", "raw_logs"))
    state, landing = str(tmp_path / "state"), str(tmp_path / "landing")
    # Half a copy, as a stop leaves it: some rows and no success mark.
    stored.limit(3).coalesce(1).write.parquet(f"{state}/start/copy-0")
    os.remove(f"{state}/start/copy-0/_SUCCESS")
    for part in (logs.where("logIndex % 2 = 0"), logs.where("logIndex % 2 = 1")):
        part.write.mode("append").parquet(landing)
        source = spark.readStream.schema(logs.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        live.start_ledger_ingest(source, stored, state, plans.TRACKED, TRANSFER_TOPIC).awaitTermination()
    columns = ["contract", "transactionHash", "logIndex", "blockNumber", "from", "to", "token_id"]
    got, want = (sorted(map(str, df.select(columns).collect())) for df in (
        live.ledger_table(spark, state), plans.ledger_sync_job(spark, base)))
    assert got == want and len(got) > stored.count()
