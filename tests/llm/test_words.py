import numpy as np
import pyarrow as pa

from pitwall.llm.words import slices, split_words

TEXTS = ["a b  a", None, "", " \t\n", "b c\n b", "a", "é x y z", "A a"]


def test_words_equal_those_split_at_ascii_white_space():
    words = split_words(pa.array(TEXTS))
    found = [words.data[s:e].tobytes() for s, e in zip(words.starts, words.ends)]
    assert found == [w for t in TEXTS for w in (t or "").encode().split()]
    assert words.counts.tolist() == [len((t or "").encode().split()) for t in TEXTS]
    assert len(set(words.codes.tolist())) == len(set(found))


def test_windows_stay_inside_their_text_and_equal_ones_have_equal_hashes():
    words = split_words(pa.array(["a b c", "x", "a b", "b c a b"]))
    hashes, first, text = words.windows(2)
    assert text.tolist() == [0, 0, 2, 3, 3, 3] and first.tolist() == [0, 1, 4, 6, 7, 8]
    assert hashes[0] == hashes[2] == hashes[5] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 3


def test_lower_case_folds_ascii_letters_only():
    words = split_words(pa.array(["ABz", "abZ", "É", "é"]), lower=True)
    assert words.codes[0] == words.codes[1] and words.codes[2] != words.codes[3]


def test_slices_keep_all_rows_in_order():
    batch = pa.record_batch({"text": ["x" * 3_000_000, None, "a", "y" * 1_500_000, "z" * 1_500_000], "n": range(5)})
    parts = list(slices(iter([batch.slice(0, 0), batch])))
    assert np.concatenate([p.column("n").to_numpy() for p in parts]).tolist() == [0, 1, 2, 3, 4]
    assert len(parts) == 3
