"""Language identification by cross-parsing entropy."""

from __future__ import annotations

import math
import re
import sys
from array import array

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"
#: Texts drawn for each language, and the characters of distinct words kept of them.
SAMPLE_TEXTS, SAMPLE_CHARS = 150, 120_000
#: Words whose phrase counts one task remembers.
REMEMBERED = 500_000
WORDS = re.compile(r"[^\W\d_]+")


class SuffixAutomaton:
    """All substrings of one text; ``step[state, character]`` follows them letter by letter."""

    def __init__(self, text: str):
        length, link, steps = array("i", [0]), array("i", [-1]), [{}]
        last = 0
        for c in text:
            new, p = len(steps), last
            length.append(length[last] + 1)
            link.append(0)
            steps.append({})
            while p >= 0 and c not in steps[p]:
                steps[p][c] = new
                p = link[p]
            if p >= 0:
                q = steps[p][c]
                if length[q] == length[p] + 1:
                    link[new] = q
                else:
                    clone = len(steps)
                    length.append(length[p] + 1)
                    link.append(link[q])
                    steps.append(dict(steps[q]))
                    while p >= 0 and steps[p].get(c) == q:
                        steps[p][c] = clone
                        p = link[p]
                    link[q] = link[new] = clone
            last = new
        self.steps = steps

    def phrases(self, text: str) -> int:
        """How many phrases cover ``text`` if each is the longest match from where the last one ended."""
        steps, n, state = self.steps, 0, 0
        for c in text:
            longer = steps[state].get(c)
            if longer is None:
                n += state > 0
                longer = steps[0].get(c, 0)
                n += not longer
            state = longer
        return n + (state > 0)


def learn(texts: dict[str, list[str]], sample_chars: int = SAMPLE_CHARS) -> dict[str, tuple[list[dict], float]]:
    """For each language the steps of its automaton, and the bits that name a place in its sample.

    The sample is the distinct words of the texts, in order, up to ``sample_chars``.
    """
    model = {}
    for lang in sorted(texts):
        words = dict.fromkeys(w for t in texts[lang] for w in WORDS.findall(t.lower()))
        sample = " ".join(["", *words, ""])[:sample_chars]
        if words:
            model[lang] = (SuffixAutomaton(sample).steps, math.log2(len(sample)))
    return model


def _predict(texts: pa.Array, model: dict) -> pa.Array:
    """``(lang, score)`` for each text, as :class:`LanguageModel` defines them."""
    langs = list(model)
    automata = []
    for steps, _ in model.values():
        a = SuffixAutomaton("")
        a.steps = steps
        automata.append(a)
    bits = np.array([b for _, b in model.values()])
    counts: list[list[int]] = []

    class Known(dict):
        def __missing__(self, word: str) -> int:
            self[word] = n = len(counts)
            counts.append([a.phrases(f" {word} ") for a in automata])
            return n

    known, names, scores = Known(), [], []
    for text in texts:
        words = WORDS.findall((text.as_py() or "").lower())
        if len(known) > REMEMBERED:
            known.clear()
            counts.clear()
        ids = [known[w] for w in words]
        if not ids or not langs or not any(c.isalpha() for w in words for c in w):
            names.append(UNKNOWN)
            scores.append(0.0)
            continue
        if len(ids) < 50:
            total = bits * np.sum([counts[i] for i in ids], axis=0)
        else:
            times = np.bincount(ids)
            seen = np.flatnonzero(times)
            total = bits * (times[seen] @ np.array([counts[i] for i in seen.tolist()]))
        order = np.argsort(total, kind="stable")
        names.append(langs[order[0]])
        rest = total[order[1]] if len(langs) > 1 else np.inf
        scores.append(float(1 - total[order[0]] / (total[order[0]] + rest)) if rest < np.inf else 1.0)
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])


class LanguageModel:
    """Suffix automata of labelled text, one a language.

    A word is parsed from left to right into the longest phrases that occur in a
    language's sample. Phrases times the bits that name one, summed over the
    text's words, are its length in that language; the shortest wins, the
    alphabetically first of equals. Phrases end with their word, so each
    different word is parsed once a task however long the texts are.
    """

    def __init__(self, spark: SparkSession, model: dict):
        self.langs = list(model)
        self.shared = spark.sparkContext.broadcast(model)

    def predict(self, text: Column) -> Column:
        """``struct(lang, score)``: the score is the runner-up's share of both lengths, from a half to 1.

        Texts that are null or have no letter, and all texts if nothing was
        learned, give ``und`` and 0.
        """
        shared = self.shared

        @F.arrow_udf("lang string, score double")
        def run(texts: pa.Array) -> pa.Array:
            return _predict(texts, shared.value)

        return run(text)


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = SAMPLE_TEXTS,
    sample_chars: int = SAMPLE_CHARS,
) -> LanguageModel:
    """Learn languages from labelled texts; rows without a text or a label are ignored.

    Of each language about ``sample_texts`` different texts are drawn by a hash of
    the text, and ``sample_chars`` characters of their distinct words kept. Copies
    of a text count once. The sample is all that reaches the driver; it does not
    grow with the table.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    code = F.xxhash64("text", F.lit("draw"))
    sizes = dict(rows.groupBy("lang").agg(F.count_distinct(code)).collect())
    draw = F.pmod(code, F.lit(1 << 30)) / float(1 << 30)
    texts: dict[str, list[str]] = {}
    if sizes:
        share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, sample_texts / n)))
        drawn = rows.where(draw < F.try_element_at(share, "lang")).distinct().withColumn("draw", draw)
        for r in sorted(drawn.collect(), key=lambda r: (r["draw"], r["text"])):
            texts.setdefault(r["lang"], []).append(r["text"])
    return LanguageModel(docs.sparkSession, learn(texts, sample_chars))
