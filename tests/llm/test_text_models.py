"""Encoding, masking, chat formatting and trained models, on invented texts."""

import math
import random

import numpy as np
import pyarrow as pa
import tiktoken

from pitwall.llm import byte_pairs, conversations, pii, toxicity

# Made-up words; the insults stand for any that labels mark.
BENIGN = ["the", "river", "house", "with", "green", "walks", "over", "stone", "under", "light", "seven", "birds"]
INSULTS = ["blockhead", "nitwit", "dimwit"]


def test_byte_pairs_equal_the_tokenizer_library_and_decode_to_the_text(spark):
    ranks = byte_pairs.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(4)
    odd = ["".join(chr(draw.choice([draw.randrange(32, 900), draw.randrange(0x3000, 0x9FFF), 32, 10])) for _ in range(80)) for _ in range(40)]
    texts = [*odd, "", "don't  WE'LL\n\n x", "a" * 3000, "".join(draw.choices("abcdefgh", k=5000)), "🎉👩‍👧 ½"]
    rows = [(k, t, "kept") for k, t in enumerate([*texts, None])]
    encoded = byte_pairs.encode(spark.createDataFrame(rows, "id int, text string, data string"), ranks)
    ids = {r.id: r.ids for r in encoded.collect()}
    assert ids == {k: library.encode_ordinary(t or "") for k, t, _ in rows}
    data = {r.id: bytes(r.data) for r in byte_pairs.decode(encoded, ranks).collect()}
    assert data == {k: (t or "").encode() for k, t, _ in rows}
    assert byte_pairs.encode(spark.createDataFrame([], "text string"), ranks).count() == 0


def test_personal_data_is_found_checked_and_masked(spark):
    # All numbers and addresses are made up for this test.
    cases = {
        "mail a.b@x-y.example.com now": [("email", 5, 24)],
        "é a@b.cd@e.fg": [("email", 2, 8)],
        "at 10.0.0.255 not 10.0.0.256": [("ip", 3, 13)],
        "pay 4111 1111 1111 1111 or 4111 1111 1111 1112": [("card", 4, 23)],
        "+1 (017) 555-7713.": [("phone", 0, 17)],
        "IBAN GB82 WEST 1234 5698 7654 32": [("iban", 5, 32)],
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"': [("secret", 9, 49)],
        "04dbebab91ab85687d33eeaaf9ac699e1188f962": [],
        "@ a@b 1.2.3 +12 " + "1" * 6000: [],
    }
    for text, expected in cases.items():
        assert [s[:3] for s in pii.find_spans(text)] == expected, text
    rows = spark.createDataFrame([(1, "x a@b.cd y", "z"), (2, None, "z"), (3, "", None)], "id int, text string, pii string")
    masked = pii.personal_data(rows, masked="text").orderBy("id").collect()
    assert [r.text for r in masked] == ["x <EMAIL> y", None, ""]
    assert [len(r.pii) for r in masked] == [1, 0, 0]


def test_only_maximal_conversations_stay(spark):
    # Made-up chat turns: 1 and 2 are snapshots of 3; 4 copies 3; 5 differs at once.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>")]
    rows = [(c, t, *turns[t]) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for t in range(n)]
    rows += [(3, 0, "user", "hi"), (5, 0, "user", "ho"), (6, None, None, None), (None, 0, "user", "hi")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    kept = {r.conv_id: r for r in conversations.maximal_conversations(frame).collect()}
    assert {k: r.n_turns for k, r in kept.items()} == {3: 3, 5: 1, 6: 1}
    assert kept[3].chat.count("<|im_end|>") == 3 and kept[3].chat.startswith("<|im_start|>user\nhi<|im_end|>\n")
    assert kept[6].chat == "<|im_start|>user\n<|im_end|>"
    assert conversations.maximal_conversations(frame.limit(0)).count() == 0


def test_toxicity_model_knows_unseen_texts_and_spellings(spark):
    draw = random.Random(3)
    rows = []
    for k in range(600):
        words = draw.choices(BENIGN, k=draw.randrange(5, 90))
        if k % 4 == 0:
            words[draw.randrange(len(words))] = draw.choice(INSULTS)
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame.select("doc_id", "text"), frame.where("doc_id % 5 > 0").select("doc_id", "toxic"))
    held_out = toxicity.with_scores(frame.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held_out]) > 0.95
    spelt, clean, empty = model.score(pa.array(["the green blockheadd walks", "the green stone walks", None]))
    assert spelt > 0.5 > max(clean, empty)
    assert toxicity.with_scores(frame.limit(0), model).count() == 0


def test_long_secrets_are_found_whole():
    key = "ab-" * 30 + "0f" * 64  # made up for the test
    assert [s[:3] for s in pii.find_spans(f"the secret is {key}.")] == [("secret", 14, 14 + len(key))]
    assert pii.find_spans("secret " + "-" * 200_000 + " secret " + "a" * 200_000) == []


def naive_score(model, tokens, seen, total):
    """Log10 probability of one text, word by word; the last token, None, is its end."""
    encode, end = model.subwords.encoding.encode_ordinary, model.subwords.end
    words = [[end] if t is None else encode(" " + t) for t in tokens]
    ids = np.array([end, *(i for word in words for i in word)])
    logs, opened = model.attention.log_probability(ids, np.array([0, len(ids)]))
    place, score = 1, 0.0
    for token, word in zip(tokens, words):
        after = place + len(word)
        chance = logs[place:after].sum() - opened[place] + (opened[after] if after < len(ids) else 0)
        counted = (seen[token] + 1) / (total + len(seen) + 1)
        score += math.log10(model.by_count * counted + (1 - model.by_count) * math.exp(chance))
        place = after
    return score
