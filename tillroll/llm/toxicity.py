"""Toxicity of documents by a weighted finite-state pattern grammar.

Words alone say little: "he is no idiot" and "she called him an idiot" are not
insults by the author.  Small transducers read a sentence word by word, each
reading what the one before it wrote.  The first tells threats from mere mentions
of violence; the next turn what is negated into denials, what has a target into
attacks, and what somebody else said into quotes.  Each rewriting changes the weight,
and the weights of all sentences give the document's score.

Commas, colons and quotation marks end a clause, and with it negations and targets.
Reported speech goes on behind them, as in: he said, "you idiot".

The insults and their weights are learned from labelled documents, as whole words
and as stems, so inflected and compound forms match too.  The words of the other
classes are closed lists.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textblocks import pieces
from tillroll.session import cut_lineage

# Labelled documents to learn from, at most, and patterns to keep.
SAMPLE = 12_000
PATTERNS = 5_000
# Documents that must have a pattern, and how far beyond chance they must be toxic.
LEAST_DOCUMENTS = 3
LEAST_DEVIATION = 5.0
STEMS = range(5, 9)
REMEMBERED = 600_000

TOKENS = re.compile(r"[^\W_]+|[.,;:!?\n]")
NEUTRAL, PAUSE, STOP, NEGATION, REPORT, TARGET, FUTURE, THREAT, INSULT = range(9)
# What transducers write in place of threats and insults.
MENTION, DENIAL, ATTACK, QUOTE = range(9, 13)
# Closed word classes in English, German, French and Spanish.
CLASSES = {
    PAUSE: ", :",
    STOP: ". ; ! ?",
    NEGATION: "not no never nobody isn aren nicht kein keine nie ne pas jamais aucun no nunca ningún",
    REPORT: "said says say saying told tells called calls wrote writes quoted claims claimed shouted "
            "sagte sagt schrieb nannte rief dit disait écrit dijo dice llamó gritó",
    TARGET: "you your he she they him her them du dich ihr euch tu toi vous ils tú te usted ustedes ellos",
    FUTURE: "will gonna going shall must should werde wirst werden vais vas va voy vamos",
    THREAT: "kill kills killed killing hurt hurts hurting shoot shoots shooting shot stab stabs stabbed stabbing "
            "burn burns burned burning beat beats beating destroy destroys destroyed destroying "
            "töten töte tötet schlagen schlage schlägt verbrennen verbrenne tuer tue tuerai frapper frappe frapperai "
            "brûler brûle brûlerai matar mato mataré golpear golpeo golpearé quemar quemo quemaré",
}
THREAT_WEIGHT = 2.0

# From a state and the symbol read to the next state, the symbol written and a factor.
Transducer = Callable[[int, int], tuple[int, int, float]]
Rewriting = dict[int, tuple[int, float]]


def after(trigger: int, words: int, near: Rewriting, far: Rewriting | None = None,
          over_pauses: bool = False) -> Transducer:
    """Rewrite symbols by ``near`` for up to ``words`` words after a trigger, else by ``far``.

    A pause ends the reach of the trigger unless it goes ``over_pauses``.
    """
    def step(left: int, read: int) -> tuple[int, int, float]:
        written, factor = (near if left else far or {}).get(read, (read, 1.0))
        if read == PAUSE:
            left = left if over_pauses else 0
        else:
            left = words if read == trigger else max(0, left - 1)
        return left, written, factor
    return step


def compose(*transducers: Transducer) -> Callable[[list[int], list[float]], float]:
    """Read a sentence with a chain of transducers; the sum of its weights."""
    def read(symbols: list[int], weights: list[float]) -> float:
        states, total = [0] * len(transducers), 0.0
        for symbol, weight in zip(symbols, weights):
            for i, step in enumerate(transducers):
                states[i], symbol, factor = step(states[i], symbol)
                weight *= factor
            total += weight
        return total
    return read


GRAMMAR = compose(
    after(FUTURE, 3, {}, far={THREAT: (MENTION, 0.3)}),
    after(NEGATION, 2, {s: (DENIAL, 0.4) for s in (MENTION, THREAT, INSULT)}),
    after(TARGET, 4, {s: (ATTACK, 1.3) for s in (THREAT, INSULT)}),
    after(REPORT, 12, {s: (QUOTE, 0.6) for s in (THREAT, INSULT, ATTACK)}, over_pauses=True),
)


class Symbols(dict):
    """(class, weight) of a word, worked out once per distinct word."""

    def __init__(self, patterns: dict[str, float]):
        super().__init__()
        self.patterns = patterns
        self.closed = {w: kind for kind, words in CLASSES.items() for w in words.split()} | {"\n": STOP}

    def __missing__(self, word: str) -> tuple[int, float] | None:
        weights = [self.patterns[p] for p in word_patterns(word) if p in self.patterns]
        kind = self.closed.get(word, NEUTRAL)
        out = (INSULT, max(weights)) if weights else None
        if kind != NEUTRAL:
            out = (kind, THREAT_WEIGHT if kind == THREAT else 0.0)
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = out
        return out


def word_patterns(word: str) -> list[str]:
    """A word as a whole, and its stems with a trailing star."""
    return [word, *(word[:k] + "*" for k in STEMS if len(word) >= k)] if len(word) > 3 else []


def clause_features(text: str, symbols: Symbols) -> tuple[float, float, float]:
    """Logarithms of the weight of all sentences, the distinct insults, and the words."""
    tokens = TOKENS.findall(text.lower())
    read = list(map(symbols.__getitem__, tokens))
    core = [i for i, s in enumerate(read) if s is not None and s[0] >= THREAT]
    total, done = 0.0, -1
    for i in core:
        if i <= done:
            continue
        start = done = i
        while start > 0 and not (read[start - 1] and read[start - 1][0] == STOP):
            start -= 1
        while done + 1 < len(read) and not (read[done + 1] and read[done + 1][0] == STOP):
            done += 1
        sentence = [s or (NEUTRAL, 0.0) for s in read[start:done + 1]]
        total += GRAMMAR([s[0] for s in sentence], [s[1] for s in sentence])
    return np.log1p(total), np.log1p(len({tokens[i] for i in core})), np.log1p(len(tokens))


def _pattern_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each pattern, by fold and label."""
    counts: Counter = Counter()
    for batch in batches:
        for text, toxic, fold in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "fold"))):
            found = {p for w in set(TOKENS.findall((text or "").lower())) for p in word_patterns(w)}
            counts.update((p, fold, toxic) for p in found)
            counts["", fold, toxic] += 1
    if counts:
        pattern, fold, toxic = zip(*counts)
        yield pa.RecordBatch.from_pydict({"pattern": pa.array(pattern), "fold": pa.array(fold, pa.int32()),
                                          "toxic": pa.array(toxic, pa.int32()),
                                          "n": pa.array(counts.values(), pa.int64())})


def learn_patterns(counts: DataFrame) -> dict[str, float]:
    """Weight of each pattern that is toxic beyond chance: its log odds ratio."""
    is_toxic = F.col("toxic") == 1
    by_label = counts.groupBy("pattern").agg(
        F.sum(F.when(is_toxic, F.col("n")).otherwise(0)).alias("a"),
        F.sum(F.when(~is_toxic, F.col("n")).otherwise(0)).alias("b"))
    toxic, clean = by_label.where("pattern = ''").select("a", "b").first() or (0, 0)
    if not toxic or not clean:
        return {}
    chance = (F.col("a") + F.col("b")) * (toxic / (toxic + clean))
    odds = F.log((F.col("a") + 0.5) / (toxic + 1)) - F.log((F.col("b") + 0.5) / (clean + 1))
    best = (by_label.where((F.col("pattern") != "") & (F.col("a") >= LEAST_DOCUMENTS)
                           & ((F.col("a") - chance) / F.sqrt(chance) >= LEAST_DEVIATION))
                    .select("pattern", odds.alias("weight")).where("weight >= 1.5")
                    .orderBy(F.desc("weight"), "pattern").limit(PATTERNS))
    return {r["pattern"]: r["weight"] for r in best.collect()}


def _features(lexicons: list[dict[str, float]]):
    """Clause features of every text, with the lexicon that its fold names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = [Symbols(x) for x in lexicons]
        for batch in pieces(batches, "text"):
            folds = batch.column("fold").to_pylist()
            rows = [clause_features(t or "", symbols[f])
                    for t, f in zip(batch.column("text").to_pylist(), folds)]
            weight, insults, words = np.array(rows, float).T
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "weight": weight,
                                              "insults": insults, "words": words})
    return run


FEATURES = ["weight", "insults", "words"]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Coefficients of a ridge logistic regression, the last one the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    out = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ out, -30, 30)))
        slope = x.T @ (y - p) - penalty @ out
        out += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return out


def score_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, the chance of being toxic) of every text.

    ``labels`` (doc_id, toxic 0 or 1) names the documents to learn from; at most
    ``sample`` of them, chosen by a hash of the id, are used, and their texts stay
    on the executors.  Insults are learned twice, each time from half of them, and
    the other half shows how much a clause's weight means on unseen texts.

    A null text is empty; empty texts have the score of a text without any match.
    Labels that are null are ignored; without both kinds of label every score is
    the share of toxic ones, or 0.  Repeated rows and null ids stay, one row each.
    """
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    chosen = (labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
                    .dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample))
    known = cut_lineage(texts.join(F.broadcast(chosen), "id").select(
        "id", "text", "toxic", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("fold")), "sample")
    counts = cut_lineage(known.mapInArrow(_pattern_counts, "pattern string, fold int, toxic int, n long")
                              .groupBy("pattern", "fold", "toxic").agg(F.sum("n").alias("n")), "patterns")
    halves = [learn_patterns(counts.where(F.col("fold") != fold)) for fold in (0, 1)]
    kind = texts.schema["id"].dataType.simpleString()
    rows = f"id {kind}, weight double, insults double, words double"
    seen = (known.select("id", "text", "fold").mapInArrow(_features(halves), rows)
                 .join(F.broadcast(chosen), "id").select(*FEATURES, "toxic").toPandas())
    model = _model(seen)
    scored = texts.withColumn("fold", F.lit(0)).mapInArrow(_features([learn_patterns(counts)]), rows)
    total = sum((F.col(c) * float(w) for c, w in zip(FEATURES, model)), F.lit(float(model[-1])))
    return scored.select(F.col("id").alias("doc_id"), (1 / (1 + F.exp(-total))).alias("score"))


def _model(seen: pd.DataFrame) -> np.ndarray:
    if seen["toxic"].nunique() == 2:
        return fit_logistic(seen[FEATURES].to_numpy(), seen["toxic"].to_numpy())
    share = seen["toxic"].mean() if len(seen) else 0.0
    return np.array([0.0] * len(FEATURES) + [30.0 if share else -30.0])
