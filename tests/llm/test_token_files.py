import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import fail_first_task_attempt, generate_text, table
from waybook.errors import StorageError
from waybook.llm.rans import RansCoder, scaled_frequencies
from waybook.llm.token_files import read_tokens, write_tokens

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  ÉL.\u00a0a\u0301, ~ 12~ ΟΔΟΣ 📦<|endoftext|>x",
    "a.b,, c!?",
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@settings(deadline=None, max_examples=30)
@given(st.lists(st.integers(0, 70_000), min_size=1, max_size=40), st.integers(1, 60))
def test_rans_coder_round_trips_arbitrary_symbols(symbols, repeats):
    symbols = np.array(symbols * repeats)
    coder = RansCoder(scaled_frequencies(np.bincount(symbols)))
    assert (coder.decode(coder.encode(symbols), len(symbols)) == symbols).all()


def test_rans_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(1).zipf(1.2, 600_000) % 50_000
    counts = np.bincount(symbols)
    entropy_bits = -np.log2(counts[symbols] / len(symbols)).sum()
    assert (
        8 * len(RansCoder(scaled_frequencies(counts)).encode(symbols))
        < 1.04 * entropy_bits
    )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_are_written_in_order_despite_task_failures(
    spark, tmp_path, as_if_large, name, by_word
):
    rows = [(n * 7 % 50 - 9, generate_text(n, 3 * n)) for n in range(50)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        rows[3],
        (2**62 + 1, generate_text(1, 30_000)),
    ]
    tokenizer_path = tokenizer_file(name)
    docs_df = fail_first_task_attempt(table(spark, rows))
    write_tokens(
        docs_df,
        tmp_path / "t",
        tokenizer_path,
        2,
        by_word,
        file_tokens=500,
        block_tokens=700,
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected = []
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    ):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, offset, len(token_ids), token_ids))
        offset += len(token_ids)
    actual = read_tokens(spark, tmp_path / "t", split_tokens=1000).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[1]) == expected
    assert len(list(tmp_path.glob("t/*.rans"))) > 4


def test_rejects_corrupt_block_and_existing_output_directory(spark, tmp_path):
    docs_df = table(spark, [(1, generate_text(1, 500))])
    write_tokens(docs_df, tmp_path / "t", tokenizer_file(), 2)
    (token_file,) = tmp_path.glob("t/*.rans")
    # Flip one bit to corrupt the block.
    token_file.write_bytes(
        token_file.read_bytes()[:-1] + bytes([token_file.read_bytes()[-1] ^ 1])
    )
    with pytest.raises(Exception, match="fails its checksum"):
        read_tokens(spark, tmp_path / "t").collect()
    with pytest.raises(StorageError):
        write_tokens(docs_df, tmp_path / "t", tokenizer_file(), 2)


def test_by_word_mode_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="one by one"):
        write_tokens(
            table(spark, []),
            tmp_path / "t",
            tokenizer_file("byte_bpe_50k.json"),
            2,
            True,
        )


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    write_tokens(table(spark, []), tmp_path / "t", tokenizer_file(), 2, by_word=True)
    assert read_tokens(spark, tmp_path / "t").isEmpty()
