"""Score texts for toxicity with a weighted finite-state grammar over clauses.

An insult lexicon is learned from labelled texts: word stems (and whole words) that are significantly
more frequent in toxic ones. Short word lists name targets, negations, verbs of reported speech and
threats. Each clause with a lexicon word becomes a string of symbols, which passes through a chain of
transducers: reported speech, negation, target and threat, each rewriting what an insult counts as.
A logistic regression learns what each kind of match weighs. Isolated words are thus never scored
alone: an insult that is quoted, denied or aimed at the reader has a weight of its own.

The lexicon and the weights are fitted on a sample of at most about ``TRAINING_ROWS`` labelled rows;
every text is then scored as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee._shipping import ship_by_value
from marquee.llm.storage import saved

ship_by_value(__name__)

TRAINING_ROWS = 20_000
LEXICON_SIZE = 20_000
#: A stem enters the lexicon if its log-likelihood ratio is at least this (about one in a million).
SIGNIFICANCE = 24.0
_STEMS = (4, 5, 6, 8)

TARGETS = "you your yourself u ur they them he she du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tu te usted ustedes vosotros".split()
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie ne pas jamais aucun nunca jamás ningún ninguna".split()
REPORTS = "said says wrote claimed called reported quoted sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó".split()
THREATS = "kill hurt beat destroy shoot stab burn töten schlagen umbringen tuer frapper brûler matar golpear quemar".split()

_SYMBOLS = {word: symbol for symbol, words in (
    ("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS), ("threat", THREATS)) for word in words}
#: What the chain of transducers can make of a match; each kind has its own learned weight.
KINDS = ("insult", "insult_target", "insult_denied", "insult_reported", "threat_target")

#: (state, symbol read) -> (next state, symbol written); other symbols pass and keep the state.
SPEECH = {("plain", "report"): ("quoted", "report"), ("quoted", "insult"): ("quoted", "insult_reported"),
          ("quoted", "threat"): ("quoted", "other")}
DENIAL = {("plain", "negation"): ("near", "negation"), ("near", "other"): ("last", "other"),
          ("last", "other"): ("plain", "other"), ("near", "insult"): ("plain", "insult_denied"),
          ("last", "insult"): ("plain", "insult_denied"), ("near", "threat"): ("plain", "other"),
          ("last", "threat"): ("plain", "other")}
AIM = {("plain", "target"): ("aimed", "target"), ("aimed", "insult"): ("aimed", "insult_target")}
MENACE = {("plain", "threat"): ("threatened", "other"), ("threatened", "target"): ("plain", "threat_target")}


def transduce(symbols: list[str], arcs: dict) -> list[str]:
    """Rewrite a string of symbols by one transducer that starts in the state ``plain``."""
    state, out = "plain", []
    for symbol in symbols:
        state, written = arcs.get((state, symbol), (state, symbol))
        out.append(written)
    return out


def parse_clause(symbols: list[str]) -> list[str]:
    """The composed grammar: reported speech, then denial, then target, then threat."""
    for arcs in (SPEECH, DENIAL, AIM, MENACE):
        symbols = transduce(symbols, arcs)
    return symbols


@dataclass(frozen=True)
class Grammar:
    """A lexicon (stem, or word ending in ``$``, to weight) and the weights of the match kinds."""

    lexicon: dict[str, float]
    weights: tuple[float, ...] = ()
    intercept: float = 0.0


_CLAUSE = re.compile(r"[^.!?;:,\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


class _Matcher:
    def __init__(self, lexicon: dict[str, float]) -> None:
        self.lexicon = lexicon
        self.finder = ahocorasick.Automaton()
        for stem in [*lexicon, *THREATS]:
            self.finder.add_word(stem.rstrip("$"), len(stem.rstrip("$")))
        self.finder.make_automaton()

    def weight(self, word: str) -> float:
        """The strongest of the word's lexicon entries, 0 if it has none."""
        return max([self.lexicon.get(word + "$", 0.0), *(self.lexicon.get(word[:n], 0.0) for n in _STEMS)])

    def features(self, text: str) -> list[float]:
        """For each kind the sum of its matches' weights, then the weight of the strongest match."""
        found, strongest, text, done = [0.0] * len(KINDS), 0.0, text.lower(), 0
        for end, length in self.finder.iter(text):
            start = end - length + 1
            if start < done or (start and text[start - 1].isalpha()):
                continue
            begin = max(text.rfind(mark, done, start) for mark in ".!?;:,\n") + 1
            clause = _CLAUSE.match(text, max(begin, done))
            done = clause.end()
            words = _WORD.findall(clause[0])
            weights = [self.weight(word) for word in words]
            symbols = ["insult" if w else _SYMBOLS.get(word, "other") for word, w in zip(words, weights)]
            for kind, weight in zip(parse_clause(symbols), weights):
                if kind in KINDS:
                    found[KINDS.index(kind)] += weight or 1.0
                    strongest = max(strongest, weight or 1.0)
        return [*np.log1p(found).tolist(), strongest]


def clause_features(text: Column, lexicon: dict[str, float]) -> Column:
    """What the grammar finds in each text, as an array of ``len(KINDS) + 1`` numbers."""
    @F.arrow_udf("array<double>")
    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(lexicon)
        for column in texts:
            out = []
            for at in range(0, len(column), 500):  # few texts at a time as Python strings
                out += [matcher.features(text or "") for text in column[at:at + 500].to_pylist()]
            yield pa.array(out, pa.list_(pa.float64()))

    return features.asNondeterministic()(text)


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Stems and words that mark toxic texts, with their log-odds. ``labelled``: ``text``, ``toxic``."""
    words = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}']+"), lambda w: F.length(w) >= _STEMS[0]))
    stems = F.flatten(F.transform(words, lambda w: F.array(
        F.concat(w, F.lit("$")), *[F.when(F.length(w) >= n, F.left(w, F.lit(n))) for n in _STEMS])))
    counts = (labelled.select(F.explode(F.array_distinct(stems)).alias("stem"), "toxic").where("stem IS NOT NULL")
              .groupBy("stem").agg(F.sum("toxic").cast("double").alias("bad"), F.count("*").cast("double").alias("n")))
    all_bad, total = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < all_bad < total:
        return {}
    rate = all_bad / total

    def part(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    ratio = 2 * (part(F.col("bad"), F.col("n") * rate) + part(F.col("n") - F.col("bad"), F.col("n") * (1 - rate)))
    odds = (F.log((F.col("bad") + 0.5) / (all_bad + 1.0))
            - F.log((F.col("n") - F.col("bad") + 0.5) / (total - all_bad + 1.0)))
    best = (counts.where(F.col("bad") > F.col("n") * rate).select("stem", ratio.alias("ratio"), odds.alias("odds"))
            .where((F.col("ratio") >= SIGNIFICANCE) & (F.col("odds") >= 2)).orderBy(F.desc("ratio"), "stem").limit(size))
    return {row["stem"]: row["odds"] for row in best.collect()}


def learn_grammar(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Grammar:
    """Fit the lexicon on three quarters of a labelled sample and the weights on the rest.

    Rows without a text or a label are left out. Without both kinds of labels, every text scores 0.5
    or, with one kind only, as that kind.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    share = min(1.0, rows / max(labels.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    labelled = saved(documents.where("text IS NOT NULL").select("doc_id", "text")
                     .join(labels.where(draw < share * 1_000_000), "doc_id")
                     .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))), "toxicity-training")
    lexicon = learn_lexicon(labelled.where("part > 0"))
    rest = labelled.where("part = 0") if lexicon else labelled
    kinds = rest.select("toxic").distinct().count()
    if not kinds:
        return Grammar(lexicon, (0.0,) * (len(KINDS) + 1), 0.0)
    points = rest.select(array_to_vector(clause_features(F.col("text"), lexicon)).alias("features"),
                         F.col("toxic").cast("double").alias("label")).cache()
    fitted = LogisticRegression(regParam=1e-3, maxIter=50).fit(points)
    points.unpersist()
    return Grammar(lexicon, tuple(float(x) for x in fitted.coefficients), max(-20.0, min(20.0, float(fitted.intercept))))


def toxicity_score(text: Column, grammar: Grammar) -> Column:
    """The probability that a text is toxic, from 0 to 1. Null and empty texts get the base rate."""
    found = F.zip_with(clause_features(text.cast("string"), grammar.lexicon),
                       F.array(*[F.lit(w) for w in grammar.weights]), lambda x, w: x * w)
    return 1 / (1 + F.exp(-F.aggregate(found, F.lit(grammar.intercept), lambda total, x: total + x)))


def drop_toxic(documents: DataFrame, grammar: Grammar, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with all of their columns."""
    scored = documents.select(F.struct("*").alias("row")).withColumn("score", toxicity_score(F.col("row.text"), grammar))
    return scored.where(F.col("score") < threshold).select("row.*")
