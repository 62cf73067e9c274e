"""Job ids in their short form."""

from __future__ import annotations

from pyspark.sql import functions as F

from runlens.functions.ids import pack_id, unpack_id


def test_packed_ids_are_short_and_come_back(spark):
    guid = "41424344-4546-4748-494A-4B4C4D4E4F50"
    # The second text has the same 16 bytes as the packed GUID.
    ids = [guid, "ABCDEFGHIJKLMNOP", guid.replace("-", ""), guid[:-1] + "g", guid + "\n", "J1", "Ü", "", None]
    packed = spark.createDataFrame([(i,) for i in ids], "job_id string").withColumn("packed", pack_id())
    rows = packed.select("job_id", "packed", unpack_id("packed").alias("again"), F.length("packed").alias("bytes")).collect()
    assert [row["again"] for row in rows] == ids
    assert len({row["packed"] and bytes(row["packed"]) for row in rows}) == len(ids)
    assert rows[0]["bytes"] == 16
