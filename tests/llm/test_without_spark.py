"""Parts that work on plain values: encoding, planes, packing plans, matrices, archives, models."""

import io
import random

import numpy as np
import pyarrow as pa
import pytest

from tablemigrate.llm import archives, packing, sharding, token_planes, tokens
from tablemigrate.llm.licenses import align
from tablemigrate.llm.near_duplicates import shingle_sets
from tablemigrate.llm.neighbours import search
from tablemigrate.llm.quality import BUCKETS, DIMENSIONS, Embeddings
from tablemigrate.llm.tokens import default_tokenizer, encoder
from tablemigrate.llm.toxicity import fit
from tablemigrate.llm.words import by_bytes, column


def test_encoding_by_word_equals_encoding_whole_texts():
    rng = random.Random(1)
    # Made-up texts with marks, rare letters and control characters.
    texts = ["", " ", "it's don't", "é café!", "İstanbul ΑΣ.", "a\x1cb\x85c", "x<|endoftext|>y"]
    texts += ["".join(rng.choice("aB'é.,! \ńİß12_-<|>יִΣ日") for _ in range(40)) for _ in range(300)]
    own = encoder(default_tokenizer())
    ids, begins = own.encode(pa.array(texts))
    expected = own.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids[i:j].tolist() for i, j in zip(begins, begins[1:], strict=False)] == [e.ids for e in expected]


def test_lower_case_is_looked_up_for_letters_only():
    own = tokens.Encoder(default_tokenizer())
    texts = ["Word WORD word, Straße ÉTÉ été ªº µ", "<|ENDOFTEXT|> <|endoftext|> A<|ENDOFTEXT|>", "Don't DON'T AB12 ab12"]
    ids, begins = own.encode(pa.array(texts))
    expected = own.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids[i:j].tolist() for i, j in zip(begins, begins[1:], strict=False)] == [e.ids for e in expected]
    assert "word" in own.known and "WORD" not in own.known


def test_encoder_keeps_words_in_use_when_it_forgets_others(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    own, learnt = tokens.Encoder(default_tokenizer()), []
    learn = own._learn
    monkeypatch.setattr(own, "_learn", lambda words: learnt.append(set(words)) or learn(words))
    for text in ("one two three four", "three four five", "four five"):
        ids, _ = own.encode(pa.array([text]))
        assert ids.tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
    assert learnt[1] == {"five"} and learnt[2] == set()
    assert "one" not in own.known


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits, tmp_path):
    ids = np.random.default_rng(1).integers(0, 2**32, 1003).astype(np.uint32)
    with open(tmp_path / "x", "wb") as out:
        writer = token_planes.PlaneWriter(out, block_ids=100, bits=bits)
        writer.add([5, None, 7], [500, 0, 503], ids)
        writer.close()
    with pa.OSFile(str(tmp_path / "x")) as file:
        ((keys, counts, back),) = token_planes.read_documents(file)
    assert (keys, counts) == ([5, None, 7], [500, 0, 503]) and (back == ids).all()


def test_packing_places_every_piece_without_gaps():
    rng = random.Random(1)
    for _ in range(30):
        capacity = rng.choice([5, 20, 100])
        counts = {n: rng.randint(1, 50) for n in rng.sample(range(1, capacity + 1), rng.randint(1, capacity))}
        places = {}
        for run in packing.plan(counts, capacity):
            for k in range(run.count):
                places.setdefault(run.sequence + k, []).append((run.offset, run.length))
        for parts in places.values():
            ends = np.cumsum([n for _, n in sorted(parts)])
            assert [0, *ends[:-1]] == [at for at, _ in sorted(parts)] and ends[-1] <= capacity
        assert sum(map(len, places.values())) == sum(counts.values())
    assert packing.plan({}) == []


def test_communication_matrix_has_both_sums():
    matrix = np.array(sharding.communication_matrix([10, 0, 25, 7], [11, 11, 10, 10], 1))
    assert matrix.sum(axis=1).tolist() == [10, 0, 25, 7] and matrix.sum(axis=0).tolist() == [11, 11, 10, 10]
    rng = np.random.default_rng(1)
    draws = [sharding.hypergeometric(30, 70, 20, rng) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.4


def test_arc_versions_and_their_warc_form():
    block = b"HTTP/1.1 200 OK\r\nX-Key: 4\r\n\r\n<p>body"
    for version, names, more in ((1, "", ""), (2, "Result-code Checksum ", "200 - ")):
        text = f"{version} 0 Example\nURL IP-address Archive-date Content-type {names}Archive-length\n\n".encode()
        data = b"filedesc://x 0.0.0.0 2026 text/plain %d\n" % len(text) + text
        data += f"http://a.example/b c 192.0.2.1 202601 text/html {more}{len(block)}\n".encode() + block + b"\n"
        (record,) = archives.read_arc(io.BufferedReader(io.BytesIO(data)))
        assert record.fields["URL"] == "http://a.example/b c" and record.payload == b"<p>body"
        packed = archives.warc_record("x", record, None)
        ((fields, back),) = archives.read_warc(archives.gzip.GzipFile(fileobj=io.BytesIO(packed)))
        assert back == block and fields["WARC-Date"] == "2026-01-01T00:00:00Z"
        assert fields["WARC-Payload-Digest"] == archives.digest(b"<p>body")
        with pytest.raises(ValueError):
            list(archives.read_arc(io.BufferedReader(io.BytesIO(data[:-9]))))


def test_alignment_skips_an_added_word():
    assert align(np.array([1, 2, 3, 4]), np.array([9, 1, 2, 8, 3, 4]), 1) == (4, 1, 5)


def test_collision_search_finds_the_nearest():
    vectors = np.random.default_rng(1).normal(size=(2000, 16))
    longest = np.linalg.norm(vectors, axis=1).max()
    found = search(vectors[:50], vectors, longest, 10)
    best = np.argsort(-vectors[:50] @ vectors.T, axis=1)[:, :10]
    assert np.mean([np.isin(a, b).mean() for a, b in zip(best, found, strict=True)]) >= 0.9


def test_pairs_of_terms_count_beyond_their_sum():
    rng = np.random.default_rng(1)
    # Made-up terms: 1 and 2 are harmless alone and toxic together; the others mean nothing.
    has = rng.random((3000, 12)) < 0.5
    rows, terms = np.nonzero(has)
    labels = (has[:, 1] & has[:, 2]).astype(float)
    model = fit(rows, terms.astype(np.uint64), labels)
    place = np.searchsorted(model.terms, [1, 2])
    one, other, both = model.margin(np.array([place[0], place[1], *place]), np.array([0, 1, 2, 4]))
    assert both > 0 > max(one, other)


def test_a_neutral_term_counts_beside_a_telling_one():
    # Made-up terms: 1 is as often toxic as any, but always is beside 2, which is mostly harmless without it.
    rng = np.random.default_rng(1)
    has = rng.random((8000, 40)) < 0.3
    has[:, :4] = False
    has[:400, 1] = True
    has[:20, 2] = has[400:440, 2] = True
    has[1000:1380, 3] = True
    labels = np.zeros(8000)
    labels[:20] = labels[1000:1380] = 1
    rows, terms = np.nonzero(has)
    model = fit(rows, terms.astype(np.uint64), labels)
    assert {1, 2, 3} <= set(model.terms.tolist())
    place = np.searchsorted(model.terms, [1, 2])
    one, other, both = model.margin(np.array([place[0], place[1], *place]), np.array([0, 1, 2, 4]))
    assert both > 0 > max(one, other)


def test_scores_do_not_depend_on_how_batches_are_cut():
    rng = np.random.default_rng(1)
    model = Embeddings(rng.normal(size=(BUCKETS, DIMENSIONS)), rng.normal(size=(DIMENSIONS, 2)), np.zeros(2))
    texts = [" ".join(f"word{k}" for k in rng.integers(0, 500, n)) for n in (2_000, 0, 5, 40_000, 3_000, 1, 900)]
    batch = pa.record_batch({"text": [None, *texts], "row": range(8)})
    parts = list(by_bytes([batch], most=20_000))
    assert [r for p in parts for r in p["row"].to_pylist()] == list(range(8)) and len(parts) >= 3
    assert all(p.num_rows == 1 or sum(len(t or "") for t in p["text"].to_pylist()) <= 20_000 for p in parts)
    cut = np.concatenate([model.score(column(p, "text")) for p in parts])
    assert np.allclose(cut, model.score(column(batch, "text")), rtol=0, atol=1e-9)
    assert list(by_bytes([batch.slice(0, 0)])) == []
    sets = [shingle_sets(column(p, "text"), 3) for p in parts]
    whole, starts = shingle_sets(column(batch, "text"), 3)
    assert (np.concatenate([found for found, _ in sets]) == whole).all()
    assert np.concatenate([np.diff(s) for _, s in sets]).tolist() == np.diff(starts).tolist()


def test_pieces_are_encoded_from_little_text_at_once(monkeypatch):
    sizes = []

    class Documents:
        def select(self, *names):
            return self

        def mapInArrow(self, function, schema):
            return function

    class Encoder:
        def encode(self, texts):
            sizes.append(texts.nbytes)
            return np.zeros(len(texts), np.uint32), np.arange(len(texts) + 1)

    monkeypatch.setattr(packing, "encoder", lambda path: Encoder())
    cut = packing.token_pieces(Documents(), "any")
    batch = pa.record_batch({"doc_id": list(range(28)), "text": ["a" * 100_000] * 28})
    pieces = pa.Table.from_batches(cut([batch]))
    assert pieces["doc_id"].to_pylist() == list(range(28)) and set(pieces["length"].to_pylist()) == {2}
    assert len(sizes) == 2 and max(sizes) < 2.2e6
