"""Token alignment, files of token ids and whitening against plain versions, over small rows made up for the tests."""

import collections
import io
import os
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import id_coder, pieces, token_files
from tidemark.llm.id_coder import decode_blocks, encode_blocks
from tidemark.llm.pieces import Pieces, byte_tokenizer
from tidemark.llm.token_alignment import align, align_tokenizers, byte_level_bytes, piece_bytes
from tidemark.llm.token_files import IdWriter, read_ids, read_token_files, write_token_files
from tidemark.llm.whitening import largest_components, whiten

TEXTS = ["The cat sat on the mat.", " two  spaces\n\tand tabs ", "x y  z 　w  v", "a<|endoftext|> b <|endoftext|>", "日本語 テキスト です",
         "don't  'll 123 4567 a1b2", "▁marked ▁ text", "a\x00b \x00c", "café café ÀÉ", "", None, " ", "\n", "a", "word " * 3000, "The cat sat on the mat."]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k if k != 3 else None, text, "clash") for k, text in enumerate(TEXTS)] + [(0, TEXTS[0], "clash"), (0, "other", "clash")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, rare string").repartition(3)


def plain_alignment(texts, byte_level, sentence_pieces):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=sentence_pieces)
    in_a, in_b = byte_level_bytes(byte_level), piece_bytes(model)
    rows, counts = [], collections.Counter()
    for text in texts:
        a, b = byte_tokenizer(byte_level, special=False)([f" {text}"])[0], model.encode(text or "")
        whole = bool(text) and b"".join(in_a[x] for x in a) == b"".join(in_b[x] for x in b) == f" {text}".encode()
        a, b = (a, b) if whole else ([], [])
        ends_a, ends_b = np.cumsum([len(in_a[x]) for x in a]).tolist(), np.cumsum([len(in_b[x]) for x in b]).tolist()
        links = [(a[i], b[ends_b.index(end)]) for i, end in enumerate(ends_a) if end in ends_b]
        groups, i, j = [], 0, 0
        for end in ends_a:
            if end in ends_b:
                m, n = ends_a.index(end) + 1, ends_b.index(end) + 1
                groups.append(f"{','.join(map(str, a[i:m]))}|{','.join(map(str, b[j:n]))}")
                i, j = m, n
        counts.update(links)
        rows.append((len(a), len(b), links, ";".join(groups)))
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(a, b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for a, b, links, groups in rows]


@pytest.mark.parametrize("frequent", [1 << 18, 5])
def test_alignment_equals_a_plain_version_with_and_without_rare_links(documents, files, monkeypatch, frequent):
    from tidemark.llm import token_alignment

    monkeypatch.setattr(token_alignment, "FREQUENT_LINKS", frequent)
    rows = documents.collect()
    got = align_tokenizers(documents, *files).collect()
    expected = plain_alignment([r.text for r in rows], *files)
    assert collections.Counter(map(tuple, got)) == collections.Counter((r.doc_id, *e) for r, e in zip(rows, expected))


def test_alignment_of_no_documents(documents, files):
    assert align_tokenizers(documents.filter("false"), *files).collect() == []


def test_alignment_does_not_depend_on_how_many_pieces_are_held(files, monkeypatch):
    import pyarrow as pa

    from tidemark.llm import token_alignment

    texts = pa.array([t or "" for t in TEXTS])
    whole = token_alignment.AlignedPieces(*files)(texts)
    monkeypatch.setattr(token_alignment, "PIECES_AT_ONCE", 7)
    assert token_alignment.AlignedPieces(*files)(texts) == whole


def test_long_texts_have_their_links_in_small_parts(files):
    import pyarrow as pa

    from tidemark.llm.token_alignment import LINKS_IN_PART, AlignedPieces, in_parts

    links = AlignedPieces(*files)(pa.array(["word " * 3000, "", "a cat", "word " * LINKS_IN_PART]))[-1]
    parts = in_parts(links)
    assert [[x for part in text for x in part] for text in parts.to_pylist()] == links.to_pylist()
    assert max(len(part) for text in parts.to_pylist() for part in text) == LINKS_IN_PART
    assert all(text for text in parts.to_pylist())


def test_groups_end_where_tokens_of_both_end():
    assert align([1, 2, 3], [7, 8], [2, 3, 1], [5, 1]) == [([1, 2], [7]), ([3], [8])]
    assert align([1], [2], [3], [3]) == [([1], [2])]
    assert align([], [], [], []) == []


def test_pieces_encode_like_whole_texts(files):
    import pyarrow as pa

    texts = [t or "" for t in TEXTS]
    pieces = Pieces(pa.array(texts))
    for special in (True, False):
        encode = byte_tokenizer(files[0], special)
        ids, offsets = pieces.joined(encode(pieces.distinct))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == encode(texts)


@pytest.mark.parametrize("vocabulary", [1, 2, 300, 50_257])
def test_blocks_of_ids_survive_coding(vocabulary):
    random = np.random.default_rng(vocabulary)
    blocks = [random.integers(0, vocabulary, n) for n in (0, 1, 2, 700, 5000)]
    blocks += [np.zeros(4000, np.int64), np.minimum(random.zipf(1.3, 4000), vocabulary) - 1, np.tile([vocabulary - 1, 0], 600)]
    packed = encode_blocks(blocks, vocabulary)
    assert all((a == b).all() for a, b in zip(decode_blocks(packed, [len(b) for b in blocks], vocabulary), blocks))
    # Each block can be read without the others.
    assert (decode_blocks([packed[6]], [4000], vocabulary)[0] == blocks[6]).all()
    assert len(packed[5]) < 200
    with pytest.raises(ValueError):
        encode_blocks([np.array([vocabulary])], vocabulary)


@pytest.mark.parametrize("kept", [48 << 20, 300, 0])
def test_pieces_are_encoded_alike_in_rows_and_from_memory(files, monkeypatch, kept):
    import pyarrow as pa

    monkeypatch.setattr(pieces, "KEPT_BYTES", kept)
    monkeypatch.setattr(pieces, "ROW_BYTES", 40)
    plain = byte_tokenizer(files[0], special=True)
    encode = token_files.TextEncoder(files[0])
    for texts in ([t or "" for t in TEXTS], ["The cat", " sat on", ""], [t or "" for t in TEXTS[::-1]], []):
        ids, offsets = encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == plain(texts)


def test_pieces_that_a_tokenizer_changes_are_encoded_one_by_one():
    import pyarrow as pa

    # A made-up tokenizer of letters that writes every "x" as "y" and drops "z".
    encode = pieces.PieceEncoder(lambda texts: [[ord(c) for c in t.replace("x", "y").replace("z", "")] for t in texts], {k: bytes([k]) for k in range(128)})
    ids, whole = encode(pa.array([" ab", " x", " c", " z", "z", " d"]))
    assert ids.to_pylist() == [[32, 97, 98], [32, 121], [32, 99], [32], [], [32, 100]]
    assert whole.tolist() == [True, False, True, False, False, True]


class Stored(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_blocks_of_only_different_ids_survive_coding():
    ids = np.random.default_rng(2).permutation(1 << 20)
    assert (decode_blocks(encode_blocks([ids], 1 << 20), [len(ids)], 1 << 20)[0] == ids).all()


def test_memory_for_coding_stays_small():
    ids = (np.random.default_rng(1).zipf(1.3, 3 << 20) % 50_000).astype(np.int32)
    stored = Stored()
    tracemalloc.start()
    try:
        writer = IdWriter(stored, 50_257)
        for first in range(0, len(ids), 1 << 18):
            writer.add([first], ids[first:first + (1 << 18)], np.array([0, 1 << 18]))
        writer.close()
        at = 0
        for _, found, _ in read_ids(stored):
            assert (found == ids[at:at + len(found)]).all()
            at += len(found)
        assert at == len(ids)
        assert tracemalloc.get_traced_memory()[1] < 150 << 20
    finally:
        tracemalloc.stop()


def test_documents_longer_than_a_round_of_blocks_and_damaged_files(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 64)
    monkeypatch.setattr(token_files, "SIDE_BY_SIDE", 4)
    sizes = [0, 1000, 3, 0, 255, 257, 0]
    ids, offsets = np.arange(sum(sizes)) % 90, np.concatenate([[0], np.cumsum(sizes)])
    stored = Stored()
    writer = IdWriter(stored, 90)
    writer.add(list("abc"), ids[:1003], offsets[:4])
    writer.add(list("defg"), ids[1003:], offsets[3:] - 1003)
    writer.close()
    found = [(name, part[a:b].tolist()) for names, part, at in read_ids(stored) for name, a, b in zip(names, at, at[1:])]
    assert found == [(name, ids[a:b].tolist()) for name, a, b in zip("abcdefg", offsets, offsets[1:])]
    data = bytearray(stored.getvalue())
    data[20] ^= 1
    with pytest.raises(ValueError):
        list(read_ids(Stored(bytes(data))))
    with pytest.raises(ValueError):
        list(read_ids(Stored(bytes(data[:-3]))))


@pytest.mark.parametrize("file_ids", [1 << 26, 10])
def test_token_files_give_back_all_ids_in_order(documents, files, monkeypatch, file_ids):
    monkeypatch.setattr(token_files, "FILE_IDS", file_ids)
    got = read_token_files(write_token_files(documents, files[0])).orderBy("start").collect()
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    at = 0
    assert len(got) == len(rows)
    for row, found in zip(rows, got):
        ids = byte_tokenizer(files[0], special=True)([row.text or ""])[0] + [0]
        assert (found.id, found.start, bytes(found.ids)) == (row.doc_id, at, np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_token_files_of_no_documents(documents, files):
    assert read_token_files(write_token_files(documents.filter("false"), files[0])).collect() == []


@pytest.mark.parametrize("size", [1, 3, 9, 64])
def test_components_equal_those_of_the_whole_matrix(size):
    random = np.random.default_rng(size)
    half = random.standard_normal((size, 2 * size)) * (1 + np.arange(2 * size) % 5)
    whole = half @ half.T
    values, vectors = largest_components(lambda v: whole @ v, size, 4)
    known, exact = np.linalg.eigh(whole)
    count = min(4, size)
    assert np.allclose(values, known[::-1][:count], rtol=1e-12)
    assert np.allclose(np.abs((vectors * exact[:, ::-1][:, :count]).sum(0)), 1, atol=1e-12)


def test_whitening_equals_a_plain_version(spark):
    random = np.random.default_rng(4)
    rows = [(k, (random.standard_normal(6) * [9, 5, 3, 2, 1, 1]).tolist()) for k in range(200)]
    rows += [(k, rows[0][1]) for k in range(200, 260)] + [(0, rows[3][1]), (None, rows[4][1])]
    odd = [(300, None), (301, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (302, [float("nan")] * 6), (303, [float("inf")] + [0.0] * 5)]
    short = [(304, [-0.0, 1.5]), (305, [])]
    frame = spark.createDataFrame([(*r, 1) for r in rows + odd + short], "vec_id bigint, embedding array<double>, x int").repartition(4)
    kept = [(i, v + [0.0] * (6 - len(v))) for i, v in rows + short]
    x = np.floor(np.array([v for _, v in kept]) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(0)
    values, vectors = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    white = np.abs((x - mean) @ vectors[:, :4] / np.sqrt(values[:4]))
    expected = sorted((str(i), c + 1, int(d), round(float(w[c]), 6)) for (i, _), d, w in zip(kept, ((n * x - fit.sum(0)) ** 2).sum(1), white) for c in range(4))
    got = whiten(frame).collect()
    assert sorted((str(r.vec_id), r.component, r.deviation, round(abs(r.whitened), 6)) for r in got) == expected
    assert all(r.n == n and r.identity_error < 1e-9 and abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 for r in got)


def test_whitening_without_vectors_or_variance(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, None), (2, [])], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in line) == [(1, 1, 1.0), (2, 1, 1.0)]
