"""Token ids against the tokenizers library, and decoding."""

import os
import random
from functools import partial

import pyarrow as pa
import pytest
from made_up import SCHEMA, odd_documents, prose
from pyspark.sql import functions as F

from orderstar.llm import subwords

#: Bits of text that a cut could spoil: contractions, added tokens, marks and letters that combine.
BITS = """a b th ing ' 's 're 'll 12 3 !? <|endoftext|> <|start of text|> é é ́ ̣ 🙂 😘 한 ᅡ Σ İ J̌ 中文 ſ Å""".split(" ") + [" ", "\n", "\x00", "\x1c", "\xa0"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def random_text(pick):
    bits = pick.sample(BITS, pick.choice([2, 4, len(BITS)]))
    return "".join(pick.choice(bits) for _ in range(pick.randint(1, 150)))


def test_halves_put_together_equal_the_whole(definition):
    pick, encode = random.Random(6), partial(subwords.encode_piece, definition=definition)
    for _ in range(3000):
        text = random_text(pick)
        pieces = [encode(p) for p in subwords.cut_in_halves(text, pick.randint(1, 40))]
        want = encode(text)
        got = subwords.put_all_together(pieces, encode)
        assert (got.text, got.ids.tolist()) == (text, want.ids.tolist())
        assert subwords.encode_texts([text], definition)[0].tolist() == want.ids.tolist()


def test_pieces_that_travel_without_their_middle(definition, monkeypatch):
    monkeypatch.setattr(subwords, "EDGE_TOKENS", 20)
    pick, encode = random.Random(8), partial(subwords.encode_piece, definition=definition)
    for text in [*("".join(random_text(pick) for _ in range(8)) for _ in range(300)), "a" * 5000]:
        cut = subwords.cut_in_halves(text, len(text) // 3)
        sent = [{"text": pa.scalar(t), **dict(zip(("ids", "start", "end"), subwords.packed([encode(t)]).flatten(), strict=True))} for t in cut]
        pieces = [subwords.unpacked({k: v if k == "text" else v[0] for k, v in p.items()}) for p in sent]
        assert subwords.put_all_together(pieces, encode).ids.tolist() == encode(text).ids.tolist()


@pytest.mark.parametrize("whole_chars", [100, subwords.WHOLE_CHARS])
def test_documents_of_every_length(spark, definition, whole_chars):
    pick = random.Random(7)
    texts = [random_text(pick) for _ in range(50)] + [prose(1, 9000), "ab" * 30_000, "x" * 5000 + "́" * 3000, None, "", " \n"]
    docs = spark.createDataFrame([(i % 40, t, "en", "s", 0) for i, t in enumerate(texts + texts[-6:])], SCHEMA)
    tokenizer = subwords.load_tokenizer(definition)[0]
    done = subwords.encode_documents(docs, definition, piece_chars=100, whole_chars=whole_chars)
    rows = done.select("text", "ids", subwords.decode_ids(F.col("ids"), definition).alias("decoded")).collect()
    assert len(rows) == len(texts) + 6
    for r in rows:
        want = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want and r.decoded == tokenizer.decode(want, skip_special_tokens=False)


def test_odd_rows_and_clashing_columns(spark, definition):
    docs = odd_documents(spark).withColumns({"ids": F.lit(1), "text_key": F.lit(2)})
    done = subwords.encode_documents(docs, definition)
    assert done.columns == [*docs.columns, "_ids"] and done.count() == docs.count()
    assert done.where("text is null or trim(text) = ''").select(F.max(F.size("_ids"))).first()[0] == 0
    assert subwords.encode_documents(docs.limit(0), definition).collect() == []
