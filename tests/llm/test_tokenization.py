"""Compare the automaton with naive BPE and the tokenizers library. Malformed texts are synthetic."""

import hashlib
import json
import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm import queries, tokenization
from claimloom.llm.automaton import NONE, Automaton
from claimloom.llm.tokenization import Vocabulary, with_decoded_text, with_token_ids
from tests.llm.support import documents, generate_text, table, count_shuffles
from tests.support import collect_sorted_rows, sort_rows

TOKENIZER_FILES = [queries.WORD_TOKENIZER, queries.PACKING_TOKENIZER]
EDGE_CASE_TEXTS = [
    "",
    " ",
    ".a,b",
    "  two  spaces \n\n\tand\r\nbreaks  ",
    "It's they'RE I'll 'd ''s 1,234.50 ...",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>.",
    "ΟΔΟΣ İstanbul ǅ ß e\u0301 \u0301 가\u11a8 Ⅷ ½",
    "a\u00a0 b\u2003 \u3000 c\u0085 \u180e d\x1c \x00e \u200b ",
    "汉字没有空格。😀👩‍👩‍👧 \U0010ffff",
    "a" * 5001,
    "ab" * 2000 + "!" * 3000 + " " * 1000,
]
TEXT_FRAGMENTS = [
    *" \n\t.,'!aAsté1ßΣ\u00a0\u2028\u0301\x0c汉",
    "<|endoftext|>",
    "the",
    "ing",
    "  ",
]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def both(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return Vocabulary(path), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    expected_ids = [
        e.ids for e in reference.encode_batch(texts, add_special_tokens=False)
    ]
    encoded = vocabulary.encode(pa.array(texts, pa.binary()))
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()
    ] == expected_ids
    expected_texts = reference.decode_batch(expected_ids, skip_special_tokens=False)
    assert vocabulary.decode(encoded).to_pylist() == expected_texts


def apply_reference_bpe(word, merges):
    """Encode a word with naive BPE, applying each merge in order from left to right."""
    for left, right, merged_id in merges:
        output_tokens = []
        for token in word:
            if output_tokens and (output_tokens[-1], token) == (left, right):
                output_tokens[-1] = merged_id
            else:
                output_tokens.append(token)
        word = output_tokens
    return list(word)


@pytest.mark.parametrize("seed", range(12))
def test_automaton_accepts_exactly_the_canonical_bpe_sequences(seed):
    rng = random.Random(seed)
    merges = []
    token_bytes = [[0], [1]]
    while len(merges) < 9:
        pair = rng.randrange(len(token_bytes)), rng.randrange(len(token_bytes))
        if pair not in {merge[:2] for merge in merges}:
            merges.append((*pair, len(token_bytes)))
            token_bytes.append(token_bytes[pair[0]] + token_bytes[pair[1]])
    automaton = Automaton([0, 1], merges)

    paths = np.array(list(product(range(len(token_bytes)), repeat=3)))
    states = np.zeros(len(paths), int)
    for tokens in paths.T:
        states = np.where(states == NONE, NONE, automaton.follow(states, tokens))
    is_canonical = [
        apply_reference_bpe(sum((token_bytes[t] for t in p), []), merges) == p
        for p in paths.tolist()
    ]
    assert (states != NONE).tolist() == is_canonical

    words = [word for length in range(1, 11) for word in product([0, 1], repeat=length)]
    ids, offsets = automaton.encode(
        np.concatenate(words), np.array(list(map(len, words)))
    )
    actual = [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])]
    assert actual == [apply_reference_bpe(word, merges) for word in words]


@pytest.mark.parametrize("merges", [[(0, 1, 2), (1, 0, 2)], [(0, 3, 2), (0, 1, 3)]])
def test_rejects_merges_with_duplicate_or_undefined_tokens(merges):
    with pytest.raises(ValueError):
        Automaton([0, 1], merges)


@pytest.mark.parametrize("step", [2, 3, 64, tokenization.BYTES_PER_STEP])
def test_edge_case_texts_match_reference(both, monkeypatch, step):
    monkeypatch.setattr(tokenization, "BYTES_PER_STEP", step)
    assert_matches_reference_tokenizer(both, EDGE_CASE_TEXTS)
    assert_matches_reference_tokenizer(both, ["", ""])


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_random_texts_match_reference(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_characters_adjacent_to_letters_and_spaces_match_reference(both):
    characters = [chr(code_point) for code_point in range(0x3100)]
    assert_matches_reference_tokenizer(
        both, [f"a{c}  {c} {c}{c}. a{c}\n {c}" for c in characters]
    )


def test_handles_invalid_utf8_and_unknown_ids(both):
    vocabulary, reference = both
    invalid_utf8_ids, replacement_ids = vocabulary.encode(
        pa.array([b"a \xff b", "a \ufffd b".encode()])
    )
    assert invalid_utf8_ids == replacement_ids
    ids = [4_000_000_000, 158, 70_000, 64]
    decoded = vocabulary.decode(pa.array([np.array(ids, "<u4").tobytes()]))
    assert decoded.to_pylist() == [reference.decode(ids, skip_special_tokens=False)]


@pytest.mark.parametrize(
    "part, change",
    [("pre_tokenizer", {"use_regex": False}), ("model", {"dropout": 0.1})],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, part, change):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[1]).read_text()
    )
    config[part] |= change
    (tmp_path / "own.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        Vocabulary.named("own.json", tmp_path)


def test_alphabetic_special_token_matches_reference(tmp_path):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[1])
    )
    reference.add_special_tokens(["ENDOFTURN"])
    reference.save(str(tmp_path / "own.json"))
    texts = ["ENDOFTURN", "a ENDOFTURN b", "in aENDOFTURNword", "No ENDOF TURN"]
    assert_matches_reference_tokenizer(
        (Vocabulary.named("own.json", tmp_path), reference), texts
    )


def test_dataframe_round_trip_preserves_text(spark):
    vocabulary = Vocabulary.named(TOKENIZER_FILES[1])
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, None, generate_text(1, 400_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    input_df = documents(spark, rows).withColumnRenamed("row", "token_ids")
    decoded_df = with_decoded_text(with_token_ids(input_df, vocabulary), vocabulary)
    assert decoded_df.columns == [*input_df.columns, "decoded_text"]
    result_df = decoded_df.select("doc_id", "decoded_text")
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert count_shuffles(result_df) == 0
    assert with_token_ids(documents(spark, []), vocabulary).count() == 0


def test_round_trip_report(spark, small_tables):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[0])
    )
    expected = []
    for row in table(small_tables, "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(
        queries.token_round_trips(spark, small_tables)
    ) == sort_rows(expected)
