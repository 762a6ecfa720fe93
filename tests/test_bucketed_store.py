"""The stored result table rewrites only what new messages touch."""

import datetime as dt
import json
import os
import shutil

from test_late_messages import land
from cardsentry.operators.upsert import upsert_scored
from cardsentry.plans import jobs
from cardsentry.sources import read_table

START = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def test_messages_are_landed_once(spark, workdir):
    from test_late_messages import message

    land(spark, f"{workdir}/txn_messages.parquet", [[message(i) for i in range(5)] * 2, [message(3), message(3, partition=1)]])
    jobs.read_txn_messages_job(spark, workdir, folder=f"{workdir}/run")
    land(spark, f"{workdir}/txn_messages.parquet", [[message(i) for i in range(8)]])
    landed = jobs.read_txn_messages_job(spark, workdir, folder=f"{workdir}/run")
    assert sorted((r.msg_partition, r.msg_offset) for r in landed.collect()) == [*((0, i) for i in range(8)), (1, 3)]
