"""Rate text quality with a small convolutional network over bytes, in numpy.

The network reads every byte of a text, each with a mark that says whether the
eight bytes from there on occur again later in the text. Learned filters slide
over all of it; the text is covered by overlapping chunks, each filter's
response is max-pooled within a chunk, and the chunks' maxima and their mean
combine into one probability. Labels come from a bounded sample of labelled
texts; scoring uses nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = 512  # a byte, and the same byte where what follows is repeated
WIDTH = 6
FILTERS = 16
STEP = 128  # chunks are two steps long and start at every step
PIECE = 1 << 18  # bytes convolved at a time


def _symbols(text: str) -> np.ndarray:
    """One symbol a byte; texts are padded with spaces to at least one chunk step."""
    data = (text or "").encode().ljust(STEP + WIDTH, b" ") + b" " * 7
    n = len(data) - 7
    grams = np.empty(n, "<u8")
    for shift in range(min(8, n)):
        own = np.frombuffer(data, "<u8", count=(len(data) - shift) // 8, offset=shift)
        grams[shift::8] = own[: len(grams[shift::8])]
    bits = min(24, max(14, n.bit_length() + 5))
    places = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)
    last = np.empty(1 << bits, np.int32)  # only places written below are read
    last[places] = np.arange(n, dtype=np.int32)
    repeated = last[places] != np.arange(n, dtype=np.int32)
    return np.frombuffer(data, np.uint8, n).astype(np.int64) + 256 * repeated


@dataclass
class QualityModel:
    """Filter weights for each symbol at each place, and the weights that combine the pooled responses."""

    filters: np.ndarray  # WIDTH × SYMBOLS × FILTERS
    bias: np.ndarray
    combine: np.ndarray  # 2 × FILTERS: of the largest chunk response and of the chunks' mean
    offset: float

    def pooled(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each step's largest response of every filter, and where it lies."""
        ends = len(symbols) - WIDTH + 1
        best, places = [], []
        for at in range(0, ends, PIECE):
            size = min(PIECE, ends - at)
            response = self.filters[0][symbols[at : at + size]]
            for k in range(1, WIDTH):
                response += self.filters[k][symbols[at + k : at + k + size]]
            whole = size // STEP * STEP
            for part, start in ((response[:whole].reshape(-1, STEP, FILTERS), at), (response[None, whole:], at + whole)):
                if part.size:
                    inside = part.argmax(1)
                    best.append(np.take_along_axis(part, inside[:, None], 1)[:, 0])
                    places.append(inside + start + STEP * np.arange(len(part))[:, None])
        return np.concatenate(best), np.concatenate(places)

    def responses(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rectified response of every chunk, and where it comes from."""
        best, places = self.pooled(symbols)
        if len(best) > 1:  # a chunk is two neighbouring steps
            later = best[1:] > best[:-1]
            best, places = np.where(later, best[1:], best[:-1]), np.where(later, places[1:], places[:-1])
        return np.maximum(best + self.bias, 0), places

    def score(self, text: str | None) -> float:
        """The probability that a text is of good quality."""
        response, _ = self.responses(_symbols(text))
        return self._chance(response)

    def _chance(self, response: np.ndarray) -> float:
        logit = self.combine[0] @ response.max(0) + self.combine[1] @ response.mean(0) + self.offset
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def train(texts: list[str], labels: list[int], rounds: int = 12, rate: float = 0.02, seed: int = 3) -> QualityModel:
    """A model fitted to whole texts labelled 1 (good) or 0, by stochastic gradient steps with Adam.

    Without texts of both labels the model gives every text the label's share.
    """
    chance = np.random.default_rng(seed)
    share = (sum(labels) + 1) / (len(labels) + 2)
    model = QualityModel(
        chance.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        chance.normal(0, 0.1, (2, FILTERS)).astype(np.float32), float(np.log(share / (1 - share))),
    )
    if len(set(labels)) < 2:
        model.combine[:] = 0
        return model
    coded = [_symbols(t) for t in texts]
    weights = {"filters": model.filters, "bias": model.bias, "combine": model.combine, "offset": np.array([model.offset], np.float32)}
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    step, batch = 0, 32
    for turn in range(rounds):
        order = chance.permutation(len(coded))
        for at in range(0, len(order), batch):
            change = {k: np.zeros_like(v) for k, v in weights.items()}
            for i in order[at : at + batch]:
                response, places = model.responses(coded[i])
                error = (model._chance(response) - labels[i]) / batch
                change["offset"] += error
                change["combine"] += error * np.stack([response.max(0), response.mean(0)])
                back = np.full(response.shape, 1 / len(response)) * model.combine[1]
                back[response.argmax(0), np.arange(FILTERS)] += model.combine[0]
                back = (error * back * (response > 0)).astype(np.float32)
                change["bias"] += back.sum(0)
                for k in range(WIDTH):
                    np.add.at(change["filters"][k], (coded[i][places + k], np.arange(FILTERS)), back)
            step += 1
            now = rate * (1 - turn / rounds)
            for k, w in weights.items():
                first[k] += 0.1 * (change[k] - first[k])
                second[k] += 0.01 * (change[k] ** 2 - second[k])
                w -= now * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
            model.offset = float(weights["offset"][0])
    return model


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample: int = 2_000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
) -> QualityModel:
    """A model learned from at most ``sample`` whole texts, half of each label where there are enough.

    ``labels`` has the label, 0 or 1, of some ids. The sample is drawn by a hash
    of the id, so the same tables give the same model. Labels that are null or
    belong to no document are ignored, an id with both labels counts for
    either, and null texts count as empty.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("id IS NOT NULL").distinct()
    drawn = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(sample // 2) for label in (0, 1)]
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(drawn[0].union(drawn[1])), "id").orderBy("id", "label", "text").collect()
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score): the probability of good quality of every whole text, between 0 and 1.

    Null counts as empty, and an empty text has a score like any other. Each
    row is scored on its own, repeated rows and null ids too.
    """
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([model.score(t.as_py()) for t in batch.column(1)], pa.float64())], schema.names)

    return docs.select(id_column, F.col(text_column)).mapInArrow(score, schema)


def keep_good(docs: DataFrame, model: QualityModel, least: float, text_column: str = "text") -> DataFrame:
    """The documents whose text scores ``least`` or more, with all their columns."""
    place = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(t.as_py()) >= least for t in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
