"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8
bytes, each keeps its strongest response, and a softmax layer turns the
responses into languages. A filter is a table with a weight for every byte at
every place, so looking two bytes up at once replaces most multiplications.
The network is trained here, in numpy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes in a window, widths of the filters and number of filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 8
#: Labelled documents of each language that training reads at most, and code points it reads of each.
TRAINING_DOCUMENTS, TRAINING_CHARS = 750, 2_000
#: The answer for a text without a letter.
UNDETERMINED = "und"


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each window starts, in rows of (text number, start).

    The last window of a text ends with the text; shorter texts are filled up with zeros.
    """
    data = b"".join(t if len(t) >= WINDOW else t.ljust(WINDOW, b"\0") for t in texts)
    size = np.maximum(np.fromiter(map(len, texts), np.int64, len(texts)), WINDOW)
    first = np.cumsum(size) - size
    count = -(-size // WINDOW)
    owner = np.repeat(np.arange(len(texts)), count)
    k = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return np.frombuffer(data, np.uint8), np.stack([owner, first[owner] + np.minimum(k * WINDOW, size[owner] - WINDOW)], 1)


@dataclass
class LanguageModel:
    """languages; filters[width]: (width, 256, FILTERS); the output layer and its bias."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def __post_init__(self):
        pair = lambda a, b: (a[:, None] + b[None]).reshape(65536, -1)
        # Two neighbouring bytes index one row; an odd last place has its own table.
        self._pairs = {w: [pair(f[j], f[j + 1]) for j in range(0, w - 1, 2)] for w, f in self.filters.items()}

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Strongest response of every filter in each window of bytes."""
        two = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        out = []
        for w, tables in self._pairs.items():
            n = WINDOW - w + 1
            total = tables[0][two[:, :n]]
            for j, table in enumerate(tables[1:], 1):
                total += table[two[:, 2 * j : 2 * j + n]]
            if w % 2:
                total += self.filters[w][w - 1][windows[:, w - 1 :]]
            out.append(total.max(1))
        return np.maximum(np.concatenate(out, 1), 0)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Per text, the softmax of its windows' mean scores; every byte is read."""
        data, windows = _windows(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        span = np.arange(WINDOW)
        for i in range(0, len(windows), 256):
            owner, start = windows[i : i + 256].T
            np.add.at(scores, owner, self._responses(data[start[:, None] + span]) @ self.output + self.bias)
        scores /= np.bincount(windows[:, 0], minlength=len(texts))[:, None]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """lang_pred and score; UNDETERMINED with score 0 where a text is null or has no letter."""
        known = [isinstance(t, str) and _has_letter(t) for t in texts]
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=texts.index)
        some = texts[known]
        for i in range(0, len(some), 200):
            part = some.iloc[i : i + 200]
            p = self.probabilities([t.encode("utf-8", "replace") for t in part])
            out.loc[part.index, "lang_pred"] = np.array(self.languages, object)[p.argmax(1)]
            out.loc[part.index, "score"] = p.max(1)
        return out


def fit(texts: list[str], languages: list[str], steps: int = 500, batch: int = 64, seed: int = 7) -> LanguageModel:
    """Train with Adam on random windows; languages are drawn equally often."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    data, windows = _windows([t.encode("utf-8", "replace") for t in texts])
    label = np.array([names.index(x) for x in languages])[windows[:, 0]]
    by_label = [np.flatnonzero(label == k) for k in range(len(names))]
    n = FILTERS * len(WIDTHS)
    weights = {w: rng.normal(0, 0.1, (w, 256, FILTERS)) for w in WIDTHS}
    weights |= {"output": rng.normal(0, 0.1, (n, len(names))), "bias": np.zeros(len(names))}
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    span = np.arange(WINDOW)
    for step in range(1, steps + 1):
        y = rng.integers(0, len(names), batch)
        start = windows[[rng.choice(by_label[k]) for k in y], 1]
        x = data[start[:, None] + span]
        grads, peaks, hidden = {}, {}, []
        for w in WIDTHS:
            total = sum(weights[w][j][x[:, j : WINDOW - w + 1 + j]] for j in range(w))
            peaks[w] = total.argmax(1)
            hidden.append(total.max(1))
        h = np.concatenate(hidden, 1)
        scores = np.maximum(h, 0) @ weights["output"] + weights["bias"]
        p = np.exp(scores - scores.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        p[np.arange(batch), y] -= 1
        p /= batch
        grads["output"], grads["bias"] = np.maximum(h, 0).T @ p, p.sum(0)
        back = (p @ weights["output"].T) * (h > 0)
        for i, w in enumerate(WIDTHS):
            grads[w] = np.zeros_like(weights[w])
            own = back[:, i * FILTERS : (i + 1) * FILTERS]
            for j in range(w):
                seen = x[np.arange(batch)[:, None], peaks[w] + j]
                np.add.at(grads[w][j], (seen, np.arange(FILTERS)[None]), own)
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            weights[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    as_float = {k: v.astype(np.float32) for k, v in weights.items()}
    return LanguageModel(names, {w: as_float[w] for w in WIDTHS}, as_float["output"], as_float["bias"])


def held_out(key: str = "doc_id"):
    """Whether a document is kept from training: a quarter of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_language_model(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on at most ``documents`` labelled texts of each language in docs (doc_id, text, lang) that are not held out.

    The sample is each language's documents with the lowest hashed ids, so it
    does not depend on the order or partitions of the rows and rare languages
    are learned too. Of each text a stretch from anywhere in it is read. Rows
    without text, language or a letter are left out; of rows with the same id and
    language one is used.
    """
    usable = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang", "text")
    ids = usable.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("place"))
    counts = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # About four times the sample: enough of the lowest places, and no more rows to rank however large the corpus.
    low = ids.join(F.broadcast(counts), "lang").where(F.col("place") * F.col("n").cast("double") < float(4 * documents * (1 << 30)))
    lowest = Window.partitionBy("lang").orderBy("place", "doc_id")
    chosen = low.withColumn("i", F.row_number().over(lowest)).where(F.col("i") <= documents).select("doc_id", "lang")
    room = F.greatest(F.length("text") - TRAINING_CHARS, F.lit(0)) + 1
    stretch = F.substring("text", (F.pmod(F.xxhash64(F.lit("stretch"), "doc_id"), room) + 1).cast("int"), F.lit(TRAINING_CHARS))
    # At most ``documents`` rows for each language, whatever the corpus.
    read = usable.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").groupBy("doc_id", "lang").agg(F.min(stretch).alias("text"))
    rows = [(t, lang) for _, lang, t in read.orderBy("doc_id", "lang").collect() if t and _has_letter(t)]
    if not rows:
        return LanguageModel([UNDETERMINED], {w: np.zeros((w, 256, FILTERS), np.float32) for w in WIDTHS}, np.zeros((FILTERS * len(WIDTHS), 1), np.float32), np.zeros(1, np.float32))
    return fit([t for t, _ in rows], [lang for _, lang in rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs with lang_pred and score (0 to 1), from the whole text alone.

    A null text and one without a letter are UNDETERMINED with score 0. Columns
    of docs that have these names are replaced, all others carried along.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.predict(texts)

    predict = F.pandas_udf(predict, "lang_pred string, score double")
    return docs.withColumn("_language", predict("text")).select(*(F.col(f"`{c}`") for c in docs.columns), "_language.*")
