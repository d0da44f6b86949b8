import numpy as np
from pyspark.sql import functions as F

from sitrep.llm import common


def test_words_hash_alike_wherever_they_stand(monkeypatch):
    text = ("The quick the\tQUICK\x0bé É ééé " + "x" * 40 + "\n a").encode()
    whole = common.hash_words(text)
    words = text.lower().split()
    assert len(whole) == len(words)
    assert all((whole[i] == whole[j]) == (words[i] == words[j]) for i in range(len(words)) for j in range(i))
    monkeypatch.setattr(common, "_BLOCK", 16)  # blocks end between words; one word is longer than a block
    assert (common.hash_words(text) == whole).all()
    assert len(common.hash_words(b" \n ")) == 0


def test_running_total_crosses_partitions(spark):
    df = spark.range(1000).select("id", (F.col("id") % 7).alias("v")).repartition(6)
    found = common.running_total(df, ["id"], "v", "before").orderBy("id").collect()
    assert [r.before for r in found] == [0, *np.cumsum([i % 7 for i in range(999)])]


def test_lower_ascii(spark):
    rows = spark.createDataFrame([("AbZ É",), ("AbZ",), (None,)], "t string")
    assert [r[0] for r in rows.select(common.lower_ascii(F.col("t"))).collect()] == ["abz É", "abz", ""]
