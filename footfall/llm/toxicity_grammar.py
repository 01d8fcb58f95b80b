"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols (insult, slight, threat, target, negation and others). A cascade
of small transducers, composed into one, rewrites them: an insult after a negation
is 'denied', in reported speech 'quoted', with a target in its clause 'directed'; a
threat counts once someone means it and it has a target. Strong findings add up to
the score of a clause and of a document. Of weak ones only the strongest counts, so
a long text is not rejected for many of them.

Besides the stated words, insults are learned as word beginnings that labelled toxic
documents hold far more often than others, beyond chance. All labels count, so more
of them find rarer words, in any language that writes words of four letters or more.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from math import exp, log

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import stored

#: Words that insult wherever they stand.
INSULTS = (
    "arsehole arseholes asshole assholes bastard bastards bitch bitches cretin cretins cunt cunts dickhead dickheads dimwit dimwits"
    " dipshit dipshits douchebag douchebags dumbass dumbasses fuckwit fuckwits halfwit halfwits idiot idiots imbecile imbeciles"
    " jackass jackasses lowlife lowlifes moron morons motherfucker motherfuckers nitwit nitwits retard retards scumbag scumbags"
    " shithead shitheads slut sluts twat twats wanker wankers whore whores"
    " arschloch arschlöcher dummkopf hurensohn hurensöhne schlampe vollidiot vollidioten wichser"
    " abruti abrutis connard connards connasse enculé enculés salope salopes"
    " cabrón cabrones gilipollas hijoputa imbécil imbéciles pendejo pendejos"
).split()
#: Words that insult only if said of someone: 'you are garbage', but not 'take out the garbage'.
SLIGHTS = (
    "brainless clown clowns contemptible coward cowards creep creeps despicable dirt disgusting dumb filth filthy fool fools freak freaks garbage"
    " hideous loser losers parasite parasites pathetic pig pigs rat rats repulsive revolting scum stupid swine trash ugly vermin vile worthless"
).split()
SUBJECTS = ("you", "you're", "he", "he's", "she", "she's", "they", "they're")
#: Words that may stand between a subject and what is said of it.
LINKS = "a absolute all an and are but complete fucking is just little nothing really so such the total utterly was were".split()
#: Forms that can announce an act; 'killed' and the like tell of one.
THREATS = ("kill", "killing", "hurt", "hurting", "destroy", "destroying", "shoot", "shooting", "stab", "stabbing")
TARGETS = ("your", "yourself", "them", "him", "her", "these", "those", "people")
#: Who means a threat, or calls for it.
INTENTS = ("i", "i'm", "i'll", "i'd", "we", "we're", "we'll", "we'd", "let's", "gonna", "should", "someone", "somebody", "go")
NEGATIONS = ("not", "never", "no", "isn't", "aren't", "don't", "wasn't", "didn't", "doesn't", "won't", "wouldn't", "can't", "cannot", "couldn't", "shouldn't")
REPORTS = ("said", "says", "called", "calls", "quoted", "wrote", "alleged", "reportedly")

#: Score of the symbols that the cascade ends with.
WEIGHTS = {"insult": 1.0, "directed": 1.5, "quoted": 0.3, "denied": 0.2, "menace": 1.5, "threat": 0.1, "slight": 0.1}
#: From this weight on, findings add up.
STRONG = 1.0
#: Labelled texts that must hold a stem, and how many stems may pass by chance.
LEAST_TEXTS = 5
BY_CHANCE = 0.05
_FLUSH = 1 << 18
_STEM_LENGTHS = range(4, 11)
_LONGEST = _STEM_LENGTHS[-1]

#: (state, symbol) -> (next state, new symbol); symbols without an entry pass and leave the state as it is.
Transducer = dict[tuple, tuple]


def _predicate() -> Transducer:
    """A slight is an insult if only linking words or others of its kind part it from a subject."""
    rules: Transducer = {(state, "subject"): (1, "target") for state in (0, 1)} | {(state, "link"): (state, "other") for state in (0, 1)}
    return rules | {(1, "slight"): (1, "insult")} | {(1, symbol): (0, symbol) for symbol in ("other", "target", "threat", "intent", "report")}


def _negation(reach: int = 3) -> Transducer:
    """An insult or a threat at most ``reach`` words after a negation is denied."""
    rules: Transducer = {(s, "negation"): (reach, "other") for s in range(reach + 1)}
    for left in range(1, reach + 1):
        rules |= {(left, symbol): (left - 1, symbol) for symbol in ("other", "target", "intent")}
        rules |= {(left, symbol): (left - 1, "denied") for symbol in ("insult", "threat")}
    return rules


def _report() -> Transducer:
    """Insults and threats after a word of speech are quoted."""
    return {(0, "report"): (1, "other"), (1, "report"): (1, "other"), (1, "insult"): (1, "quoted"), (1, "threat"): (1, "quoted")}


def _target() -> Transducer:
    """An insult after a target is directed."""
    return {(0, "target"): (1, "target"), (1, "insult"): (1, "directed")}


def _menace() -> Transducer:
    """A threat that begins its clause or that someone means is a menace if its target is one of the next two words."""
    start, told, meant, near, next_to = 0, 1, 2, 3, 4
    rules: Transducer = {(start, symbol): (told, symbol) for symbol in ("other", "target", "insult", "directed", "quoted", "denied")}
    rules |= {(state, "intent"): (meant, "other") for state in (start, told, near, next_to)}
    rules |= {(state, "threat"): (near, "threat") for state in (start, meant, near, next_to)}
    rules |= {(state, "target"): (meant, "menace") for state in (near, next_to)}
    return rules | {(near, "other"): (next_to, "other"), (next_to, "other"): (meant, "other")}


def compose(first: Transducer, second: Transducer, symbols: Sequence[str]) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``; the start state is (0, 0)."""
    rules, open_states, seen = {}, [(0, 0)], {(0, 0)}
    while open_states:
        a, b = state = open_states.pop()
        for symbol in symbols:
            next_a, middle = first.get((a, symbol), (a, symbol))
            next_b, out = second.get((b, middle), (b, middle))
            rules[state, symbol] = ((next_a, next_b), out)
            if (next_a, next_b) not in seen:
                seen.add((next_a, next_b))
                open_states.append((next_a, next_b))
    return rules


_SYMBOLS = ("insult", "slight", "threat", "subject", "link", "target", "intent", "negation", "report", "other")


def _grammar() -> tuple[Transducer, tuple]:
    whole = _predicate()
    for step in (_report(), _negation(), _target(), _menace()):
        composed = compose(whole, step, _SYMBOLS)
        # States of a composition start at (0, 0), so the next one maps that to its own start.
        whole = {(0 if s == (0, 0) else s, x): (0 if t == (0, 0) else t, y) for (s, x), (t, y) in composed.items()}
    return whole, 0


def strength(weights: Sequence[float]) -> float:
    """The sum of the strong weights or, without any, the largest of the weak ones."""
    return sum(w for w in weights if w >= STRONG) or max(weights, default=0.0)


_CLAUSE_END = regex.compile(r"[.!?;:\n]+")
_LETTERS = regex.compile(r"\p{L}{4,}")
_WORD = regex.compile(r"\w[\w']*")
_FIXED = {w: kind for kind, words in (("link", LINKS), ("subject", SUBJECTS), ("target", TARGETS), ("intent", INTENTS), ("negation", NEGATIONS), ("report", REPORTS)) for w in words}


def document_score(clauses: Sequence[float]) -> float:
    """The score of a document, from 0 (no finding) towards 1, from those of its clauses."""
    return 1 - exp(-strength(clauses))


class ClauseScorer:
    """Finds and scores the clauses of a text that hold an insult or a threat.

    Stated words match as whole words, ``stems`` as beginnings of words.
    """

    def __init__(self, stems: Sequence[str]):
        stems = set(stems)
        self.finder = ahocorasick.Automaton()
        stated = dict.fromkeys(INSULTS, "insult") | dict.fromkeys(SLIGHTS, "slight") | dict.fromkeys(THREATS, "threat")
        for word in {*stated, *stems}:
            self.finder.add_word(word, (len(word), stated.get(word), word in stems))
        self.finder.make_automaton()
        self.rules, self.start = _grammar()

    def clauses(self, text: str) -> Iterator[tuple[int, int, float]]:
        """(begin, end, score) of each clause with a hit, in characters of the lower-case text."""
        text = text.lower().replace("’", "'")
        hits: dict[int, str] = {}
        for last, (size, stated, stem) in self.finder.iter(text):
            begin = last - size + 1
            if begin and text[begin - 1].isalnum():
                continue
            if stem:
                hits[begin] = "insult"
            elif stated and not text[last + 1 : last + 2].isalnum():
                hits.setdefault(begin, stated)
        end = 0
        for at in sorted(hits):
            if at < end:
                continue
            begin = max((text.rfind(mark, end, at) + 1 for mark in ".!?;:\n"), default=0) or end
            close = _CLAUSE_END.search(text, at)
            end = close.start() if close else len(text)
            state, weights = self.start, []
            for word in _WORD.finditer(text, begin, end):
                symbol = hits.get(word.start()) or _FIXED.get(word[0], "other")
                state, out = self.rules[state, symbol]
                weights.append(WEIGHTS.get(out, 0.0))
            yield begin, end, strength(weights)

    def score(self, text: str) -> float:
        """From 0 (no finding) towards 1."""
        return document_score([score for _, _, score in self.clauses(text)])


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(stem, toxic, clean): in how many texts a word begins so; the empty stem counts all texts. A stem may come several times."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def flushed() -> pa.RecordBatch:
        stems = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array([counts[toxic][stem] for stem in stems], pa.int64()) for toxic in (1, 0)]
        for own in counts:
            own.clear()
        return pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *columns], ["stem", "toxic", "clean"])

    for batch in batches:
        for toxic, words in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = words.as_py().split()
            counts[toxic].update({"", *(w[:n] for w in words for n in _STEM_LENGTHS if len(w) >= n)})
            if len(counts[0]) + len(counts[1]) > _FLUSH:
                yield flushed()
    yield flushed()


def _beginnings(texts: pa.Array) -> pa.Array:
    """The distinct words of each text, cut to the length of the longest stem, in one string: an array takes several times the room."""
    return pa.array([" ".join(sorted({w[:_LONGEST] for w in _LETTERS.findall((t.as_py() or "").lower())})) for t in texts], pa.string())


def _labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(toxic, beginnings of words) of all labelled documents; equal texts count once, as toxic if one of them is."""
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    known = labels.where("toxic IN (0, 1)").select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    # Ids and hashes find the texts to read; of each, only the beginnings of its words are shuffled.
    chosen = texts.select("id", "hash").join(known, "id").groupBy("hash").agg(F.max("toxic").alias("toxic"), F.min("id").alias("id"))
    words = texts.select("id", "hash", F.arrow_udf(_beginnings, "string")("text").alias("words"))
    return words.join(chosen, ["id", "hash"]).dropDuplicates(["id", "hash"]).select("toxic", "words")


def learn_stems(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[str]:
    """Word beginnings that mark toxic documents.

    ``labels`` holds (id, toxic). A stem must be in at least ``LEAST_TEXTS`` toxic
    texts and fifty times as often there as in others, and so far from an even
    spread that among all stems fewer than ``BY_CHANCE`` would be by luck. Of nested
    stems the longest that keeps nearly all of the toxic texts stands for all.
    """
    counts = _labelled_texts(docs, labels, id_col, text_col).mapInArrow(_stem_counts, "stem string, toxic long, clean long")
    counts = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = stored(counts.where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS), "stem-counts")
    total = counts.where("stem = ''").first()
    if total is None or not total["toxic"] or not total["clean"]:
        return []
    toxic, clean, both = F.col("toxic"), F.col("clean"), F.col("toxic") + F.col("clean")
    share = total["toxic"] / (total["toxic"] + total["clean"])
    # Chernoff's bound on the binomial tail: the logarithm of how unlikely so many toxic texts are.
    surprise = toxic * F.log(toxic / both / share) + F.when(clean > 0, clean * F.log(clean / both / (1 - share))).otherwise(0)
    often = toxic / total["toxic"] >= 50 * clean / total["clean"]
    marked = counts.where((toxic >= LEAST_TEXTS) & often & (surprise >= log(counts.count() / BY_CHANCE)) & (F.col("stem") != ""))
    found = {r["stem"]: r["toxic"] for r in marked.toLocalIterator()}
    kept: list[str] = []
    covered: dict[str, int] = {}
    for stem in sorted(found, key=len, reverse=True):
        shorter = found.get(stem[:-1])
        if covered.get(stem, 0) < 0.9 * found[stem] and (shorter is None or found[stem] >= 0.9 * shorter):
            kept.append(stem)
            for n in _STEM_LENGTHS:
                covered[stem[:n]] = max(covered.get(stem[:n], 0), found[stem])
    return sorted(kept)


def score_documents(docs: DataFrame, stems: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, clauses) for every row: ``score`` from 0 (no finding) towards 1, and the clauses it rests on.

    Null and empty texts score 0; repeated rows each get their result.
    """
    stems = list(stems)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ClauseScorer(stems)
        for batch in batches:
            found = [[{"begin": b, "end": e, "score": s} for b, e, s in scorer.clauses(t.as_py() or "")] for t in batch.column(1)]
            scores = [document_score([c["score"] for c in clauses]) for clauses in found]
            kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(found, kind)], [id_col, "score", "clauses"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, score double, clauses array<struct<begin:int,end:int,score:double>>")


def drop_toxic(docs: DataFrame, stems: Sequence[str] = (), threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with all their columns; each row is judged by its own text."""
    stems = list(stems)

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = ClauseScorer(stems)
        for texts in batches:
            yield pa.array([scorer.score(t.as_py() or "") for t in texts], pa.float64())

    return docs.where(F.arrow_udf(scores, "double")(F.col(text_col)) < threshold)
