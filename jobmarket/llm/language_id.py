"""Language identification by known words, backing off to character n-grams."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.batches import accepted_by, map_column

#: Labelled documents per language that a model is fitted on, drawn at random when there are more.
DOCUMENTS_PER_LANGUAGE = 1000
#: Words and n-grams seen less often in the sample are left out of the model.
LEAST_COUNT = 3
#: The longest n-grams tried for an unseen word; shorter ones follow.
LONGEST_GRAM = 4
UNDETERMINED = "und"
#: Unseen words whose scores a task remembers.
CACHED_WORDS = 100_000

_WORD = re.compile(r"[^\W\d_]+")


def words(text: str) -> list[str]:
    """Lower-cased runs of letters."""
    return _WORD.findall(text.lower())


@dataclass(frozen=True)
class LanguageModel:
    """Per language the log frequency of words and of character n-grams, less the mean over languages."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    word_scores: np.ndarray
    gram_scores: np.ndarray

    def unseen(self, word: str) -> np.ndarray | None:
        """Mean score of the longest n-grams of an unseen word that the model knows, None if it knows none with a letter."""
        marked = f"^{word}$"
        for n in range(min(LONGEST_GRAM, len(marked)), 0, -1):
            letters = marked if n > 1 else word
            known = [k for i in range(len(letters) - n + 1) if (k := self.grams.get(letters[i : i + n])) is not None]
            if known:
                return self.gram_scores[known].mean(0)
        return None


def _scores(counts: dict[str, Counter], languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Smoothed log frequencies per language, centred so that an uninformative entry scores 0."""
    entries = {e: i for i, e in enumerate(sorted({e for c in counts.values() for e in c}))}
    table = np.full((len(entries), len(languages)), 0.5)
    for k, language in enumerate(languages):
        for entry, n in counts[language].items():
            table[entries[entry], k] += n
    logs = np.log(table / table.sum(0)) if len(entries) else table
    return entries, (logs - logs.mean(1, keepdims=True)).astype(np.float32)


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", per_language: int = DOCUMENTS_PER_LANGUAGE, seed: int = 7) -> LanguageModel:
    """Fit a model on rows with a text and a language.

    At most about ``per_language`` documents of each language are used, so the
    model's size is bounded whatever the size of the table.  Their words are
    counted by Spark.  Rows without text or language are ignored; without any
    others the model knows no language.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {}, {}, np.empty((0, 0), np.float32), np.empty((0, 0), np.float32))
    sample = rows.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in sizes.items()}, seed)

    def count(batches):
        for batch in batches:
            found: Counter = Counter()
            for text, language in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                found.update((language, w) for w in words(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.string()), pa.array(list(found.values()), pa.int64())],
                names=["lang", "word", "n"],
            )

    counted = sample.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
    languages = sorted(sizes)
    by_word: dict[str, Counter] = {k: Counter() for k in languages}
    by_gram: dict[str, Counter] = {k: Counter() for k in languages}
    for language, word, n in zip(*(c.to_pylist() for c in counted.toArrow().columns), strict=True):
        by_word[language][word] = n
        marked = f"^{word}$"
        # Each distinct word counts by the root of its frequency, so that a few frequent words don't shape all n-grams.
        weight = round(n**0.5)
        for size in range(1, LONGEST_GRAM + 1):
            for i in range(len(marked) - size + 1):
                by_gram[language][marked[i : i + size]] += weight
    by_gram = {k: Counter({g: n for g, n in c.items() if n >= LEAST_COUNT}) for k, c in by_gram.items()}
    known_words, word_scores = _scores(by_word, languages)
    known_grams, gram_scores = _scores(by_gram, languages)
    return LanguageModel(languages, known_words, known_grams, word_scores, gram_scores)


class Identifier:
    """Predicts languages with a model and remembers the scores of words that the model doesn't hold."""

    def __init__(self, model: LanguageModel):
        self.model, self.unseen = model, {}
        # The first row is for words of which the model knows nothing.
        self.extra = np.zeros((1024, len(model.languages)), np.float32)

    def _place(self, word: str) -> int:
        """Where the scores of an unseen word stand, counted after those of the model's words."""
        if (k := self.unseen.get(word)) is None:
            k, found = len(self.unseen) + 1, self.model.unseen(word)
            if k >= len(self.extra):
                self.extra = np.concatenate([self.extra, np.zeros_like(self.extra)])
            if found is None:
                k = 0
            else:
                self.extra[k] = found
            self.unseen[word] = k
        return len(self.model.word_scores) + k

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether the model knows anything in the text."""
        found = words(text) if text and self.model.languages else []
        if not any(c.isalpha() for w in found for c in w):
            return UNDETERMINED, 0.0, False
        if len(self.unseen) > CACHED_WORDS:
            self.unseen.clear()
        known, scores = self.model.words, self.model.word_scores
        places = np.array([k if (k := known.get(w)) is not None else self._place(w) for w in found], np.int64)
        old = places < len(scores)
        total = scores[places[old]].sum(0, dtype=np.float64) + self.extra[places[~old] - len(scores)].sum(0, dtype=np.float64)
        odds = np.exp(total - total.max())
        return self.model.languages[int(total.argmax())], float(1 / odds.sum()), bool((places != len(scores)).any())


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Predict the language of every whole text.

    Adds ``lang_pred`` and ``score`` (0 to 1, the prediction's share of the
    evidence) to the columns ``keep`` (default: all).  The prediction is always
    a learned language, with a low score where the model knows no word and no
    n-gram of the text.  It is ``und`` only for a text that is null or has no
    letter, or if no language was learned.  Only the text is read for a
    prediction, so rows with equal texts get the same one.  An input column
    named like a result is replaced.  An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        identifier = Identifier(shared.value)
        return lambda texts: list(zip(*(identifier.predict(t)[:2] for t in texts), strict=True))

    return map_column(docs, text_column, setup, "lang_pred string, score double", docs.columns if keep is None else keep)


def with_known_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The rows whose text has a word or n-gram that the model knows; null and letterless texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        identifier = Identifier(shared.value)
        return lambda texts: [identifier.predict(t)[2] for t in texts]

    return docs.where(accepted_by(text_column, setup))
