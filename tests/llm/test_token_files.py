import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import AddedToken, Tokenizer

from callscope.errors import JobError, MissingInputError, SettingError
from callscope.llm import tokenizing
from callscope.llm.token_files import TokenFiles, write_token_files
from tests.llm.corpora import create_documents_df, generate_text, with_edge_case_rows


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("name", "as_text"),
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_word_cache_does_not_change_token_ids(monkeypatch, name, as_text):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED", 3_000)
    fragments = [
        "a",
        "s",
        "re",
        "ll",
        "'",
        " ",
        "  ",
        "\n",
        "\t",
        "1",
        ".",
        "é",
        "日",
        "🦊",
        "\0",
        "\x1c",
        "\x7f",
        "\x85",
    ]
    fragments += [
        "\N{NO-BREAK SPACE}",
        "\N{EM SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
        "\N{OGHAM SPACE MARK}",
        "<|endoftext|>",
    ]
    rng = random.Random(13)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = as_text
    encoder = tokenizing.Encoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), "<u2", as_text
    )
    for size in (2_000, 2_000, 0, 2_000):
        texts = [
            None,
            *[
                "".join(rng.choices(fragments, k=rng.randrange(12)))
                for _ in range(size)
            ],
            "",
        ]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


@pytest.mark.parametrize("as_text", [False, True])
@pytest.mark.parametrize(
    "options", [{}, {"lstrip": True}, {"single_word": True}, {"special": False}]
)
def test_added_token_encoding_matches_reference_tokenizer(
    monkeypatch, options, as_text
):
    rng = random.Random(16)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    added_tokens = ["<|x|>", "<|x|>y", "|>y<"]
    tokenizer.add_tokens(
        [
            AddedToken(token, **{"special": True, "normalized": False} | options)
            for token in added_tokens
        ]
    )
    encoder = tokenizing.Encoder(tokenizer.to_str(), "<u2", as_text)
    tokenizer.encode_special_tokens = as_text
    if not options:
        monkeypatch.delattr(tokenizing.Encoder, "_whole")
    fragments = [
        *added_tokens,
        "<|endoftext|>",
        "<|",
        "x",
        "y",
        "'s",
        " ",
        "  ",
        "\n",
        "é",
    ]
    texts = [
        "".join(rng.choices(fragments, k=size))
        for size in [*range(10)] * 200 + [20_000]
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_documents_round_trip_in_sorted_order(spark, tmp_path, end_id):
    rng = random.Random(14)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = with_edge_case_rows(
        [generate_text(rng, rng.randrange(60), "bb") for _ in range(200)]
        + [generate_text(rng, 30_000)]
    )
    shuffled_df = create_documents_df(spark, rng.sample(rows, len(rows)))
    output_dir = tmp_path / "token files"
    write_token_files(
        shuffled_df,
        str(output_dir),
        get_tokenizer_path(),
        end_id,
        text_bytes_per_file=50_000,
    )
    expected, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], (row[1] or "").encode())
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    actual = sorted(
        TokenFiles(spark, str(output_dir)).read().collect(), key=lambda row: row.start
    )
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert len(list(output_dir.glob("part-*.zst"))) > 3


def test_short_document_decompresses_from_only_its_frame_and_dictionary(
    spark, tmp_path
):
    rng = random.Random(15)
    rows = [(doc_id, generate_text(rng, 25)) for doc_id in range(1_500)]
    token_files = write_token_files(
        create_documents_df(spark, rows),
        str(tmp_path),
        get_tokenizer_path(),
        2,
        sample_documents=500,
    )
    ids_by_doc = {
        row.doc_id: np.frombuffer(row.ids, "<u4")
        for row in token_files.read("doc_id IN (7, 9, 10)").collect()
    }
    entry = token_files.index().filter("doc_id = 9").first()
    frame = (tmp_path / entry.file).read_bytes()[entry.offset :][: entry.length]
    decompressed = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(token_files.dictionary)
    ).decompress(frame)
    assert (
        ids_by_doc.keys() == {7, 9, 10}
        and decompressed == ids_by_doc[9].astype("<u2").tobytes()
    )
    assert (
        Tokenizer.from_file(get_tokenizer_path()).decode(ids_by_doc[9][:-1])
        == rows[9][1]
    )
    assert len(frame) < len(zstandard.compress(decompressed))

    with pytest.raises(SettingError, match="not empty"):
        write_token_files(
            create_documents_df(spark, rows), str(tmp_path), get_tokenizer_path(), 2
        )
    (tmp_path / "manifest.json").write_text('{"dictionary_sha256": "another"}')
    (tmp_path / ".manifest.json.crc").unlink()
    with pytest.raises(JobError, match="not the one"):
        TokenFiles(spark, str(tmp_path))


def test_opening_incomplete_directory_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="finished token files"):
        TokenFiles(spark, str(tmp_path))
