import numpy as np
from tokenizers import Tokenizer

from feedloom.llm.packing import pack, packing_report, piece_lengths, write_buckets
from feedloom.llm.tokenizer import token_ids


def test_lengths_are_powers_of_two():
    for n in (1, 2, 3, 1023, 1024, 1025, 5000):
        lengths = piece_lengths(n, 1024)
        assert sum(lengths) == n and all(x & (x - 1) == 0 and x <= 1024 for x in lengths)
        assert len(set(lengths) - {1024}) == len([x for x in lengths if x < 1024])


def test_pieces_rebuild_every_document(spark, tokenizer_path, tmp_path):
    library = Tokenizer.from_file(tokenizer_path)
    texts = ["", None, "one two three", "é日本 <|endoftext|> x", "word and more " * 2000, "one two three"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    pieces = pack(docs, tokenizer_path)
    rows = sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start))
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids + [0]
        own = [r for r in rows if r.doc_id == i]
        assert np.frombuffer(b"".join(r.tokens for r in own), "<u4").tolist() == expected
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own[:-1]]).tolist()
        assert {r.doc_tokens for r in own} == {len(expected)}
    write_buckets(pieces, str(tmp_path / "buckets"))
    assert spark.read.parquet(str(tmp_path / "buckets" / "length=1024")).count() == sum(r.length == 1024 for r in rows)
    assert packing_report(docs.limit(0), tokenizer_path).count() == 0


def test_long_white_space_is_encoded_like_the_library(tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    for run in (" " * 2_000_000, "\n" * 2_000_000, "\r\n" * 10_000, "\u3000 " * 6_000):
        for text in (run, f"one{run}two", f"{run}.\n{run}<|endoftext|>{run}", f"a <|endoftext|>{run}'s"):
            assert token_ids(tokenizer_path, text).tolist() == library.encode(text, add_special_tokens=False).ids
