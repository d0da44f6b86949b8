from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from sitrep.llm.common import mix
from sitrep.llm.pieces import Pieces, decode_pieces, encode_pieces, model_path
from tests.llm.rows import docs_frame

TEXTS = ["Hello  world, it's\nfine \n\n  indented\ttab", "", " lead and trail  ", "é 中文 😀 ▁ sign", "a" * 30 + " " * 40 + "b",
         "\x00\x07 control", "Ununterbrochene Zusammensetzungen überall", "\n", " ", "the the the"]


@pytest.fixture(scope="module")
def model():
    with open(model_path(), "rb") as f:
        return f.read()


def test_equals_the_library_without_dropout(model, spark, data_dir):
    own, given = Pieces(model, 0.0, 0), SentencePieceProcessor(model_proto=model)
    more = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    for text in [t for t in TEXTS if "▁" not in t] + more:
        assert own.encode(text).tolist() == given.encode(text)


def test_dropout_varies_repeats_and_loses_nothing(model):
    own, again, other = Pieces(model, 0.3, 1), Pieces(model, 0.3, 1), Pieces(model, 0.3, 2)
    text = " ".join(TEXTS)
    cuts = {tuple(own.encode(text, v)) for v in range(4)} | {tuple(other.encode(text))}
    assert len(cuts) == 5
    assert tuple(own.encode(text)) == tuple(again.encode(text))
    assert all(own.decode(own.encode(t, v)) == t for t in TEXTS for v in range(4))
    whole = Pieces(model, 1.0, 1)
    assert len(whole.encode("abc def")) == 8


def cuts_of(own, ids, size):
    """How often each segmentation of a word of ``size`` letters stands in a row of its pieces."""
    found, cut = Counter(), []
    for piece in ids.tolist():
        cut.append(own.spelled[piece])
        if len(b"".join(cut)) == size:
            found[tuple(cut)] += 1
            cut = []
    assert not cut and len({b"".join(c) for c in found}) == 1
    return found


@pytest.mark.parametrize("word, n, least", [(" the", 4000, 4), (" overall", 4000, 8), (" " + "abcdefgh" * 12, 40, 30)])
def test_every_occurrence_is_cut_on_its_own(model, word, n, least):
    """As often in each way as when every occurrence is segmented from its letters."""
    own = Pieces(model, 0.1, 1)
    one, two = own.encode_all([(word * n)[1:]] * 2, [5, 6])
    assert one.tolist() != two.tolist()
    found = cuts_of(own, one, len(word))
    wanted = cuts_of(own, own.segment([word] * n, keys=mix(np.arange(n, dtype=np.uint64)))[0], len(word))
    assert len(found) >= least
    assert all(abs(found[c] - wanted[c]) < 0.03 * n + 2 for c in found | wanted)


def test_round_trip_of_a_table(spark):
    rows = [*enumerate(TEXTS), (50, None), (None, "no id"), (7, TEXTS[7]), (60, "long words " * 30_000)]
    found = encode_pieces(docs_frame(spark, rows), model_path())
    assert all(r.lossless and r.n_pieces == len(r.ids) for r in found.collect())
    back = decode_pieces(found, model_path()).collect()
    assert sorted(((r.doc_id, r.text) for r in back), key=str) == sorted(((i, t or "") for i, t in rows), key=str)
    assert encode_pieces(docs_frame(spark, []), model_path()).count() == 0
