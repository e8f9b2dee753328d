import random
from collections import Counter

import numpy as np
import pytest

from orderflow.llm import packing
from orderflow.llm.shards import read_shards, compute_training_slots, write_shards
from orderflow.llm.vocabulary import BatchTokenizer, Vocabulary
from tests.llm.corpus import documents, random_text

ROWS = [(i, random_text(i, i)) for i in range(60)]
ROWS += [(60, None), (None, "no id"), (61, "<|endoftext|> é 漢字 🙂\0")]
ROWS += [(62, random_text(1, 6000) + "  \n it's"), (63, "z" * 40_000)]
ROWS += [(64, "said again")] * 50 + [(5, "another text"), ROWS[9]]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture
def write(vocabulary, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "STREAM_BYTES", 20_000)
    monkeypatch.setattr(packing, "COPIES_PER_STREAM", 8)

    def write_to_folder(name, docs_df, **options):
        folder = tmp_path / name
        return folder, write_shards(
            docs_df,
            str(folder),
            vocabulary,
            sequence_length=128,
            shard_sequences=100,
            **options,
        )

    return write_to_folder


def shard_bytes(folder) -> bytes:
    return b"".join(file.read_bytes() for file in sorted(folder.glob("*.bin")))


def test_batch_tokenizer_matches_per_text_encoding(vocabulary):
    rng = random.Random(0)
    encoding = vocabulary.encoding()
    tokenize = BatchTokenizer(vocabulary)
    fragments = [
        *"    \n\t\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}\N{EM SPACE}aé1.'s漢🙂\0",
        "the",
        "'ll",
        "long" * 300,
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)
    ]
    for texts in (random_texts, [""], [" "], [" ", "a"]):
        packed_ids = tokenize([text.encode() for text in texts]).to_pylist()
        expected = [
            [*encoding.encode_ordinary(text), vocabulary.end_id] for text in texts
        ]
        assert [
            np.frombuffer(ids, vocabulary.dtype).tolist() for ids in packed_ids
        ] == expected


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 17, 1000, 4096, 4097])
def test_slots_are_a_permutation(count):
    assert sorted(compute_training_slots(np.arange(count), count, "key")) == list(
        range(count)
    )


def test_slots_depend_on_key_and_have_low_autocorrelation():
    indices = np.arange(5000)
    slots = compute_training_slots(indices, 5000, "key")
    assert (slots == compute_training_slots(indices, 5000, "other key")).mean() < 0.01
    assert abs(np.corrcoef(slots[1:], slots[:-1])[0, 1]) < 0.05
    assert (
        10**12 < compute_training_slots(indices, 3 * 10**12, "key").max() < 3 * 10**12
    )


def test_documents_round_trip_through_shards(spark, write, vocabulary):
    folder, manifest = write("with space", documents(spark, ROWS))
    sequences = read_shards(spark, str(folder)).collect()
    assert [row.slot for row in sequences] == list(
        range(manifest.n_sequences)
    ) and manifest.n_shards > 4
    assert [row.sequence for row in sequences] != list(range(manifest.n_sequences))
    assert np.frombuffer(shard_bytes(folder), "<u2").reshape(-1, 128).tolist() == [
        row.token_ids for row in sequences
    ]

    encoding, tokenized_docs, token_ids = vocabulary.encoding(), [], []
    for row in sorted(sequences, key=lambda row: row.sequence):
        assert set(row.token_ids[row.n_tokens :]) <= {manifest.end_id}
        doc_ids = iter(row.doc_ids)
        for token_id in row.token_ids[: row.n_tokens]:
            token_ids.append(token_id)
            if token_id == manifest.end_id:
                tokenized_docs.append((next(doc_ids), tuple(token_ids[:-1])))
                token_ids = []
    decoded_docs = Counter(
        (doc_id, encoding.decode(token_ids)) for doc_id, token_ids in tokenized_docs
    )
    assert decoded_docs == Counter((doc_id, text or "") for doc_id, text in ROWS)
    assert dict(tokenized_docs)[62] == tuple(encoding.encode_ordinary(dict(ROWS)[62]))

    assert read_shards(spark, str(folder), first_slot=234).collect() == sequences[234:]
    assert read_shards(spark, str(folder), first_slot=10**6).collect() == []


def test_rerun_after_crash_writes_identical_bytes_despite_repartitioning(spark, write):
    folder, _ = write("shards", documents(spark, ROWS), waves=1)
    expected_bytes = shard_bytes(folder)
    with pytest.raises(FileExistsError):
        write("shards", documents(spark, ROWS))
    for name in ("manifest.json", "shard-00000002.bin"):
        (folder / name).unlink()
    write("shards", documents(spark, ROWS[::-1]).repartition(3), waves=2)
    assert shard_bytes(folder) == expected_bytes


def test_empty_input_produces_no_shards(spark, write):
    folder, manifest = write("empty", documents(spark, []))
    assert manifest.n_shards == 0 and read_shards(spark, str(folder)).collect() == []
