"""The corpus operators on small tables built here, odd rows included, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import block_naming, byte_bpe, quality_pu, slot_sharding, source_mixing, surrogates
from footfall.llm import tensored_minhash, toxicity_grammar, transcript_roles, weighted_fingerprints
from footfall.llm.labelled import sampled_texts
from footfall.llm.queries import RANKS

SCHEMA = "doc_id BIGINT, text STRING, source STRING, row STRING, id INT"
WORDS = "river stone cloud lamp green north quiet paper wheel salt amber field".split()


def _texts() -> list[str | None]:
    draw = random.Random(3)
    long = [" ".join(draw.choice(WORDS) + str(draw.randrange(300)) for _ in range(n)) for n in (40, 60, 300, 9000)]
    return [None, "", " \n", "one", "one two", *long, long[0], long[1] + " more", long[2], "é ß 中文 😀", long[3]]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, short, long and repeated texts; columns whose names the operators use themselves."""
    rows = [(i, t, [None, "b", "a"][i % 3], "x", 7) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def _nothing(docs):
    return docs.limit(0)


def test_copy_groups(docs):
    texts = [t or "" for t in _texts()]
    for options in ({}, {"block_bytes": 16}, {"block_bytes": 64, "tag": lambda block: F.octet_length(block) % 2}):
        for r in block_naming.copy_groups(docs, **options).collect():
            same = [i for i, t in enumerate(texts) if t == texts[r["doc_id"]]]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
            assert r["text_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
    kept = block_naming.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns and kept.count() == len(set(texts))
    assert block_naming.copy_groups(_nothing(docs)).count() == 0


def test_tokens_equal_a_direct_encoding_however_the_text_is_cut(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    with open(path, "rb") as file:
        codec = byte_bpe.TreeCodec(file.read(), leaf_chars=7, leaf_bytes=4)
    draw = random.Random(5)
    parts = ["a", "th", "ing", " ", "  ", "\n", "'", "'re", "'s", "12", ".", "é", "中", "\t", "\xa0", "\x1f", "😀"]
    for _ in range(3000):
        pool = draw.sample(parts, draw.randint(1, 6))
        text = "".join(draw.choice(pool) for _ in range(draw.randint(0, 60)))
        assert codec.encode(text) == codec.leaf.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, path), path).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in rows} == {i: t or "" for i, t in enumerate(_texts())}


def test_shards_are_gapless_and_near_equal(spark, tmp_path):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    rows = slot_sharding.shard_by_bytes(docs, f"{tmp_path}/map", shards=7, slots=512).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 4000 and len(sizes) == 7 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))


def _linked(a: set, b: set, percent: int) -> bool:
    return bool(a) and bool(b) and 100 * len(a & b) >= percent * len(a | b)


def _shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_copies(docs):
    sets = [_shingles(t, 3) for t in _texts()]
    found = {r["doc_id"]: r for r in tensored_minhash.near_copies(docs, 3, 85).collect()}
    for i, own in enumerate(sets):
        links = [j for j, other in enumerate(sets) if i == j or _linked(own, other, 85)]
        assert found[i]["component_id"] == min(links) and found[i]["n_shingles"] == len(own)
        assert found[i]["kept"] == (min(links) == i)
    assert tensored_minhash.near_copies(_nothing(docs)).count() == 0


def _components(sets: list[set], percent: int) -> list[int]:
    """The smallest index that links reach from each set, by comparing all pairs."""
    least = list(range(len(sets)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if _linked(a, b, percent)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return least


def test_near_copies_among_many_versions_of_a_text(spark, monkeypatch):
    draw = random.Random(11)
    base = [f"{draw.choice(WORDS)}{i}" for i in range(100)]
    texts = []
    for i in range(400):
        words = list(base)
        for place in draw.sample(range(100), draw.choice([2, 3, 3, 4, 4, 5])):
            words[place] = f"new{i if draw.random() < 0.5 else i % 7}x{place}"
        texts.append(" ".join(words))
    want = _components([_shingles(t, 3) for t in texts], 85)
    assert 1 < len(set(want)) < len(texts)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    for shingles in (tensored_minhash.BLOCK_SHINGLES, 5000):
        monkeypatch.setattr(tensored_minhash, "BLOCK_SHINGLES", shingles)
        found = {r["doc_id"]: r["component_id"] for r in tensored_minhash.near_copies(rows, 3, 85).collect()}
        assert [found[i] for i in range(len(texts))] == want


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    # Made-up texts, two of them insulting.
    base = " ".join(f"{WORDS[i % 12]}{i}" for i in range(80))
    texts = [(None, "you are an idiot"), (None, "a quiet day"), (7, "you idiot"), (7, "a loud day"), (1, base), (None, base + " more"), (7, base + " end"), (7, base + " fin")]
    rows = spark.createDataFrame(texts, "doc_id INT, text STRING")
    left = toxicity_grammar.drop_toxic(rows)
    assert sorted(r["text"] for r in left.collect()) == sorted(t for _, t in texts if "idiot" not in t)
    kept = tensored_minhash.drop_near_copies(left)
    assert kept.columns == rows.columns and sorted(r["text"] for r in kept.collect()) == sorted(["a quiet day", "a loud day", base])
    same = rows.where("text LIKE '% end' OR text LIKE '% fin'")
    assert tensored_minhash.drop_near_copies(same.unionByName(same)).count() == 1


def test_mix_comes_near_its_targets(spark, docs):
    sized = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"), F.when(F.col("id") % 10 > 0, F.lit("s")).alias("source")
    )
    mix = source_mixing.mix_sources(sized, carry=["doc_id"]).toPandas()
    for _, own in mix.groupby("source_size"):
        assert abs((own["size"] * own["copies"]).sum() / own["target"].iloc[0] - 1) < 0.01
    assert mix["copies"].max() <= 2
    assert source_mixing.mixed_documents(docs).columns == docs.columns
    assert source_mixing.mixed_documents(_nothing(docs)).count() == 0


def test_fingerprints_follow_weighted_similarity(spark):
    texts = ["a a a b c d e f g h", "a b c d e f x y z w", "a a a b c d e f g h", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")
    marks = {r["doc_id"]: r["fingerprint"] for r in weighted_fingerprints.fingerprints(rows, ["doc_id"], samples=64).collect()}
    a, b = Counter(texts[0].split()), Counter(texts[1].split())
    alike = sum(marks[0][i : i + 4] == marks[1][i : i + 4] for i in range(0, 256, 4)) / 64
    assert marks[0] == marks[2] and len(marks) == 4
    assert abs(alike - sum((a & b).values()) / sum((a | b).values())) < 0.2
    edits = {r["doc_id"]: r["edited_sha256"] for r in weighted_fingerprints.edit_likeness(rows).collect()}
    assert edits[1] == hashlib.sha256((texts[1][:10] + texts[0][:9]).encode()).hexdigest()


def test_quality_model_learns_without_negatives():
    good = pa.array([f"some plain words number {i} in a sentence" for i in range(200)])
    bad = pa.array(["%% ## " * (5 + i % 7) for i in range(100)])
    x, y = quality_pu.features(good), quality_pu.features(bad)
    model = quality_pu.fit(x[:100], np.concatenate([x[100:], y]), 0.5)
    assert model.scores(x).min() > 0.5 > model.scores(y).max()


def test_class_prior_is_read_off_the_two_samples():
    draw = np.random.default_rng(3)
    good, poor = draw.normal(2, 1, (6000, 3)), draw.normal(-2, 1, (1000, 3))
    web = draw.permutation(np.concatenate([good[2000:], poor]))
    assert abs(quality_pu.estimate_prior(good[:2000], web) - 0.8) < 0.05


def test_quality_is_learned_from_good_labels_alone(spark):
    # Made-up prose and junk; many documents share one id, and one has neither id nor text.
    prose = [(i if i % 3 else -1, f"some plain words number {10 + i * 37 % 90} in a sentence that goes on") for i in range(300)]
    junk = [(1000 + i, "%% ## " * (5 + i % 7)) for i in range(60)]
    docs = spark.createDataFrame([*prose, *junk, (None, None)], "doc_id INT, text STRING")
    labels = spark.createDataFrame([(i, 1) for i in [-1, *range(100)]], "doc_id INT, quality INT")
    rows = quality_pu.score_documents(docs, quality_pu.train(docs, labels, max_positives=150, max_unlabelled=250)).collect()
    assert len(rows) == 361
    assert all((r["score"] >= quality_pu.CUT) == (r["doc_id"] < 1000) for r in rows if r["doc_id"] is not None)
    assert quality_pu.train(docs, labels.where("false")) is None
    assert quality_pu.train(docs.where("false"), labels) is None


def test_text_samples_hold_each_row_once(spark):
    rows = [(1, f"text {i % 40}") for i in range(400)] + [(None, None)] * 5
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING")
    assert sampled_texts(docs, 25).count() == 25
    assert {tuple(r) for r in sampled_texts(docs, 100).collect()} == set(rows)
    assert sampled_texts(docs, 100).count() == 41


def test_quality_cut_has_the_least_estimated_error():
    draw = np.random.default_rng(2)
    good, poor = draw.normal(4, 1, 4000), draw.normal(0, 1, 1000)
    cut = quality_pu.best_cut(good[:2000], np.concatenate([good[2000:], poor[:500]]), 0.8)
    wrong = (good < cut).sum() + (poor >= cut).sum()
    assert wrong <= 1.5 * min((good < c).sum() + (poor >= c).sum() for c in np.linspace(0, 4, 81))
    assert quality_pu.best_cut(np.ones(3), np.ones(5), 0.5) < 1


def test_toxicity_depends_on_the_clause():
    # Made-up sentences.
    scorer = toxicity_grammar.ClauseScorer(["zorb"])
    score = lambda text: sum(s for _, _, s in scorer.clauses(text))
    assert score("You are an idiot.") > score("idiot") > score("She said he is an idiot") > score("He is not an idiot")
    assert score("I will kill you") > 1 > score("kill the process") and score("") == 0 and score("zorbing") == 1


def test_clean_texts_pass_however_long_they_are(spark):
    # Made-up sentences.
    clean = [
        "A stable build helps you",
        "The storm killed three people and hurt others. " * 50,
        "kill the process, then destroy the stable volume, shoot the film, stab the potatoes " * 20,
        "She said he is an idiot. " * 20,
        "I didn't mean to hurt you. " * 20,
    ]
    toxic = ["I'll kill you", "we are going to hurt her", "Kill yourself", "you are idiots", "A quiet day. " * 500 + "You ’idiot’."]
    rows = spark.createDataFrame(list(enumerate(clean + toxic)), "doc_id INT, text STRING")
    scores = {r["doc_id"]: r["score"] for r in toxicity_grammar.score_documents(rows).collect()}
    assert [i for i, s in sorted(scores.items()) if s >= 0.3] == list(range(len(clean), len(clean + toxic)))


def test_more_labels_find_rarer_insults(spark):
    # Made-up words; each insult is in one percent of the toxic texts.
    word = lambda i: "abcdefghij"[i % 10] * 3 + "klmnopqrst"[i // 10 % 10] * 3
    rows = [(i, f"some {WORDS[i % 12]} {word(i // 10)} here" if i % 10 == 0 else f"some {WORDS[i % 12]} here", int(i % 10 == 0)) for i in range(20_000)]
    rows = [(i, f"{text} {i}", toxic) for i, text, toxic in rows]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, toxic INT")
    stems = toxicity_grammar.learn_stems(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scorer = toxicity_grammar.ClauseScorer(stems)
    assert all(scorer.score(word(i)) > 0.3 for i in range(100)) and not any(scorer.score(w) for w in ["some", "here", *WORDS])


def test_slights_count_if_said_of_someone():
    # Made-up sentences.
    scorer = toxicity_grammar.ClauseScorer([])
    assert min(map(scorer.score, ["You are a worthless freak", "they're vermin", "What an imbecile"])) > 0.3
    assert max(map(scorer.score, ["Take out your garbage", "The rats ate it", "You are not stupid", "They sold worthless stock"])) < 0.3


def test_the_next_document_is_found_by_the_id_itself(spark):
    big = 1 << 60
    for ids, kind in (([big + i for i in range(8)], "BIGINT"), ([*"abcdefgh"], "STRING"), ([3, 1, None, 2, 2, 9, 7, 5], "BIGINT")):
        rows = spark.createDataFrame([(i, f"text {n}") for n, i in enumerate(ids)], f"doc_id {kind}, text STRING")
        pairs = {r["text"]: r["next_text"] for r in weighted_fingerprints.with_next(rows, buckets=3).collect()}
        at, seen = "text 0", []
        for _ in ids:
            seen.append(ids[int(at[5:])])
            at = pairs[at]
        # Following the next documents visits all of them once, by descending id.
        start = seen.index(max((i for i in ids if i is not None)))
        assert at == "text 0" and [str(i) for i in seen[start:] + seen[:start]] == [str(i) for i in sorted(ids, key=lambda i: (i is not None, i), reverse=True)]


def test_a_word_with_a_colon_stays_in_the_text():
    # Made-up conversations.
    model = transcript_roles.fit([("User: hello\nmore\nAssistant: hi there", ["user", "+user", "assistant"])] * 20)
    assert transcript_roles.parse("Warning: do not mix these", model)[0][1] == "Warning: do not mix these"
    text = "User: what now?\nAssistant: stop\nWarning: do not mix these"
    assert "Warning: do not mix these" in transcript_roles.render(transcript_roles.parse(text, model))


def test_surrogates_grow_where_their_format_is_exhausted(spark):
    # All addresses of one format, made up.
    letters = "abcdefghijklmnopqrstuvwxyz"
    mails = [f"{a}@{b}.io" for a in letters for b in letters]
    rows = spark.createDataFrame([(0, " ".join(mails))], "doc_id INT, text STRING")
    new = surrogates.replace_personal_data(rows, "key").first()["text"].split()
    assert len(set(new)) == len(mails) and not set(new) & set(mails)


def test_transcript_roles():
    # A made-up conversation.
    text = "User: hello\nmore\nAssistant: hi there"
    model = transcript_roles.fit([(text, ["user", "+user", "assistant"])] * 20)
    assert transcript_roles.parse(text, model) == [("user", "hello\nmore"), ("assistant", "hi there")]
    assert transcript_roles.parse(" ", model) == []


def test_surrogates_are_consistent_and_distinct(spark):
    # Made-up personal data.
    texts = ["mail a.b@x.org or +1 (555) 010-2030", "a.b@x.org, Mrs. Smith", "c.d@x.org", None, "", "nothing here"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")
    new = {r["doc_id"]: r for r in surrogates.replace_personal_data(rows, "key").collect()}
    mail = new[0]["text"].split()[1]
    assert mail != "a.b@x.org" and new[1]["text"].startswith(mail + ", Mrs. ") and "Smith" not in new[1]["text"]
    assert new[2]["text"] != mail and [new[i]["text"] for i in (3, 4, 5)] == [None, "", "nothing here"]


def test_spellings_of_one_value_share_a_surrogate(spark):
    # Made-up personal data.
    found = {
        "card": ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"],
        "phone": ["+1-555-010-2030", "(555) 010-2030", "+1 (555) 010-2030", "+15550102030", "555.010.2030"],
        "name": ["Dr. Smith", "Mr Smith", "Mr. Smith", "Mr. John Smith", "Prof. J. Smith"],
    }
    rows = spark.createDataFrame([(kind, i, f"so {v}, then") for kind, own in found.items() for i, v in enumerate(own)], "kind STRING, i INT, text STRING")
    new = {(r["kind"], r["i"]): r["text"][3:-6] for r in surrogates.replace_personal_data(rows, "key").collect()}
    for kind in ("card", "phone"):
        own = [new[kind, i] for i in range(len(found[kind]))]
        assert len({re.sub(r"\D", "", v)[-10:] for v in own}) == 1
        assert [re.sub(r"\d", "0", v) for v in own] == [re.sub(r"\d", "0", v) for v in found[kind]]
        assert not {re.sub(r"\D", "", v)[-10:] for v in own} & {"1111111111", "5550102030"}
    names = [new["name", i].split() for i in range(5)]
    assert len({n[-1] for n in names}) == 1 and names[0][-1] != "Smith" and names[3][1] != "John"
    assert [n[0] for n in names] == ["Dr.", "Mr", "Mr.", "Mr.", "Prof."] and len(names[4]) == 3


def test_surrogates_keep_other_columns_and_rows(spark):
    # Made-up personal data.
    rows = [(1, "a.b@x.org", "f", 5), (1, "call +1 (555) 010-2030, Mr. Smith9@x.org", "g", 5), (None, None, "h", 5), (None, "a.b@x.org", "i", 5)]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, found STRING, n_replaced INT")
    new = {r["found"]: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert [new[k]["n_replaced"] for k in "fghi"] == [1, 3, 0, 1]
    assert new["f"]["text"] == new["i"]["text"] != "a.b@x.org" and new["h"]["text"] is None
    assert not any(part in new["g"]["text"] for part in ("555", "Smith", "9@x.org"))
    assert surrogates.replace_personal_data(docs.limit(0), "key").count() == 0
