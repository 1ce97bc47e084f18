"""Numbered lines of split log files, and the archive of a spool folder."""

import os
import random

from pyspark.sql import functions as F
from botsieve.sources.spool import text_blocks
from botsieve.streaming import jobs as J


def test_large_files_are_split_and_keep_their_line_numbers(spark, scratch):
    draw = random.Random(1)
    files = {f"{name}.json": ["x" * draw.randrange(1, 40) + f"{name}{i}\r" * draw.randrange(2) for i in range(n)]
             for name, n in [("a", 3000), ("b", 1), ("c", 700)]}
    files["b.json"] = ["", "only", "", "last"]
    os.makedirs(f"{scratch}/spool")
    for name, lines in files.items():
        with open(f"{scratch}/spool/{name}", "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(lines) + "\n" * (name != "b.json"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        blocks = text_blocks(spark.read, f"{scratch}/spool")
        assert blocks.where(F.col("path").endswith("a.json")).select("block").distinct().count() > 5
        J.start_spool_folder_ingest(spark, f"{scratch}/spool", f"{scratch}/out").awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = J.published_lines(spark, f"{scratch}/out").collect()
    assert sorted((r.spool_file, r.line_no, r.value) for r in found) == [
        (name, i, line) for name in sorted(files) for i, line in enumerate(files[name], 1) if line]


def cleaned(text):
    text = text[1:] if text.startswith("[") else text
    return text[:-1] if text.endswith(("]", ",")) else text
