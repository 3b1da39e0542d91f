"""Text operators against brute-force versions on small rows, odd ones included. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from cormorant.llm.contamination import with_passages
from cormorant.llm.masked_lm import train_network, with_pseudo_likelihood
from cormorant.llm.near_duplicates import near_duplicates
from cormorant.llm.personal_data import mask_personal_data, personal_data_spans, span_list
from cormorant.llm.repeated_passages import PASSAGE, remove_repeated_passages
from cormorant.llm.secret_scan import random_spans, rule_spans, secret_spans, train_ratio, random_strings
from cormorant.llm.word_pieces import VOCABULARY_FILE, decode, encode, read_vocabulary

ODD = [None, "", " ", "a", "é 漢字 🙂", "x" * 5000, "\n\t \r\n"]


def frame(spark, texts):
    """Texts with an id, a null id, and columns whose names operators use themselves."""
    rows = [(i, t, "kept", 1) for i, t in enumerate(texts)] + [(None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kind string, value int")


def sentences(seed, count, words=300):
    rng = random.Random(seed)
    known = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(words)]
    return [" ".join(rng.choices(known, k=rng.randint(30, 120))) for _ in range(count)]


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("a@b.com_x@c.org", "email:0:7,email:7:15"),
        ("🙂 me@mail.example.com.", "email:2:21"),
        ("1.2.3.4.5.6.7.8 and 1.2.3.999", "ip:0:7,ip:8:15"),
        ("pay 4111 1111 1111 1111, not 4111 1111 1111 1112", "card:4:23"),
        ("+1 (171) 555-2028 or +1 22", "phone:0:17"),
        ("DE89 3704 0044 0532 0130 00 but DE88 3704 0044 0532 0130 00", "iban:0:27"),
        ("DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "iban:0:27"),
        ("DE89370400440532013000 Please pay", "iban:0:22"),
        ("DE89 3704 0044 0532 0130 00 2024", "iban:0:27"),
        ("DE89370400440532013000 GB82 WEST 1234 5698 7654 32", "iban:0:22,iban:23:50"),
        ("DE89370400440532013000x", ""),
        ("ssn 123-45-6789", "id_number:4:15"),
        ("part 123-45-6789", ""),
    ],
)
def test_personal_data(spark, text, spans):
    found = personal_data_spans(frame(spark, [text])).where("doc_id = 0").select(span_list(F.col("personal_data"))).first()[0]
    assert found == spans


def test_masking_keeps_the_rest(spark):
    texts = ["write to a@b.com, now", *ODD]
    masked = {r.doc_id: r.text for r in mask_personal_data(frame(spark, texts)).collect()}
    assert masked == {0: "write to <EMAIL>, now", **dict(enumerate(ODD, 1)), None: "no id"}


def test_secrets(spark):
    ratio = train_ratio(random_strings(500), ["internationalization", "getUserAccount", "long-path-name/of/things"] * 50)
    key = "x8Kd92LmZq0PtR5vWc7YbN3fJh6sGa1"
    texts = ["token=token: abcdefg", "Api-key: short", f"api_key = '{key}'", "f" * 24, "AKIA" + "A1" * 8, f"see {key} here", *ODD]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_spans(frame(spark, texts), ratio).collect()}
    assert found[0] == [] and found[1] == []
    assert found[2] == [("assign", 0, 11 + len(key))]
    assert found[3] == [("hex", 0, 24)] and found[4] == [("access", 0, 20)]
    assert found[5] == [("random", 4, 4 + len(key))]
    assert all(found[i] == [] for i in range(6, len(texts)))
    assert rule_spans("TOKEN:abcdef") == [("assign", 0, 12)]


def test_keys_of_letters_only():
    # The keys are made up.
    ratio = train_ratio(random_strings(500), ["internationalization", "getUserAccount", "long-path-name/of/things"] * 50)
    for key in ("xKdQmLzPtRvWcYbNfJhG", "QZJXKVWPYBHGFMCDLTRN", "qzjxkvwpybhgfmcdltrnqx"):
        assert random_spans(f"see {key} here", [], ratio) == [("random", 4, 4 + len(key))]
    names = "incomprehensibilities counterrevolutionaries AbstractSingletonProxyFactoryBean MAXIMUM_CONNECTION_TIMEOUT_SECONDS"
    names += " XMLHttpRequestEventTarget src/main/java/org/apache/spark 4111111111111111 2024-01-01-12-30-00 ==================== HAHAHAHAHAHAHAHAHAHA"
    assert random_spans(names, [], ratio) == []


def test_repeated_passages_match_brute_force(spark):
    texts = sentences(1, 12)
    texts += [texts[0], texts[1][40:300] + texts[2][:250], "ab" * 300, "é" * 150, texts[3] + texts[3], *ODD]
    data = [(t or "").encode() for t in [*texts, "no id"]]
    starts: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - PASSAGE + 1):
            starts[d[i : i + PASSAGE]] = starts.get(d[i : i + PASSAGE], 0) + 1
    expected = {}
    for i, d in enumerate(data):
        gone = [False] * len(d)
        for k in range(len(d) - PASSAGE + 1):
            if starts[d[k : k + PASSAGE]] > 1:
                gone[k : k + PASSAGE] = [True] * PASSAGE
        runs = len(re.findall("x+", "".join("x" if g else "." for g in gone)))
        expected[i if i < len(texts) else None] = (len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone, strict=True) if not g))
    found = remove_repeated_passages(frame(spark, texts).repartition(3)).collect()
    assert {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


@pytest.mark.parametrize(("text", "kept"), [("only copies " * 50, b""), ("short", b"short")])
def test_texts_without_passages_left_to_count(spark, text, kept):
    found = remove_repeated_passages(frame(spark, [text] * 4).where("doc_id is not null")).collect()
    assert [(r.n_removed, bytes(r.kept)) for r in found] == [(len(text) - len(kept), kept)] * 4


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = sentences(3, 15)
    for _ in range(60):
        words = rng.choice(texts[:6]).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(["new", "other", "word"])
        texts.append(" ".join(words))
    texts += ["two words", "Two  WORDS", "one", *ODD]
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i : i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()})
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, texts), words=3, percent=85).collect()}
    assert found.pop(None) == (1, None)
    assert found == {i: (len(sets[i]), component[i]) for i in range(len(texts))}


def test_long_lists_of_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("cormorant.llm.near_duplicates.LONG_LIST", 2)
    monkeypatch.setattr("cormorant.llm.near_duplicates.BLOCK", 2)
    test_near_duplicates_match_brute_force(spark)


def test_contamination_within_the_edit_budget(spark):
    items = sentences(5, 3)
    few, many = list(items[1][:120]), list(items[2][:120])
    few[10:11], few[60:60] = [], ["z"]
    many[::4] = "z" * len(many[::4])
    texts = ["before " + items[0].upper().replace(" ", "\n") + " after", "".join(few), "".join(many), sentences(6, 1)[0], *ODD]
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, items[0])], "item_id long, text string")
    found = {r.doc_id: {p.item_id for p in r.passages} for r in with_passages(frame(spark, texts), bench).collect()}
    assert found.pop(0) == {0, 9} and found.pop(1) == {1}
    assert not any(found.values())
    none = with_passages(frame(spark, texts), bench.limit(0)).select(F.max(F.size("passages"))).first()[0]
    assert none == 0


def test_word_pieces_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    texts = ["It's  A <|endoftext|>test", "ΑΣ ́e\x1cb\x0bc", *sentences(7, 3), *ODD]
    vocabulary = read_vocabulary()
    for row in decode(encode(frame(spark, texts), vocabulary), vocabulary).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_masked_model_prefers_the_known_order(spark):
    rng = random.Random(8)
    texts = ["the cat sat on the mat and the dog lay by the door"] * 200
    shuffled = [" ".join(rng.sample(texts[0].split(), 12)) for _ in range(10)]
    network = train_network(frame(spark, texts))
    scored = with_pseudo_likelihood(frame(spark, [texts[0], *shuffled, *ODD]), network).collect()
    scores = [r.likelihood.log_likelihood for r in scored]
    assert scores[0] > max(scores[1:11])
    assert scored[11].likelihood.words == 0 and scores[11] == 0


def test_masked_model_tells_words_with_one_ending_apart(spark):
    # Made-up words: 150 frequent ones with the same ending, each with neighbours of its own, and two unknown ones.
    known = [f"left{i} word{i}zz right{i}" for i in range(150)]
    network = train_network(frame(spark, known * 60 + [f"word{i}word" for i in range(40)]))
    others = [f"left{i} word{(i + 1) % 150}zz right{i}" for i in range(150)]
    texts = [*known, *others, "left1 wordwordzz right1", "left1 qkxjqkxjzz right1"]
    rows = with_pseudo_likelihood(frame(spark, texts), network).where("doc_id is not null").orderBy("doc_id").collect()
    scores = [r.likelihood.log_likelihood for r in rows]
    assert sum(a > b for a, b in zip(scores[:150], scores[150:300], strict=True)) > 140
    assert scores[300] > scores[301]


def test_empty_tables(spark):
    empty = frame(spark, []).limit(0)
    assert remove_repeated_passages(empty).count() == 0
    assert near_duplicates(empty).count() == 0
    assert with_pseudo_likelihood(empty, train_network(empty)).count() == 0
    assert personal_data_spans(empty).count() == 0
    assert hashlib.sha256(b"").hexdigest() == spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]
