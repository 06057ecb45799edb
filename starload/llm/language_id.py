"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word in both directions and gives every byte
position a probability for each language; a document's probabilities are the
mean over all its positions. Words are read one by one, so a word that a task
has seen before is not computed again, and whole texts are affordable.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starload.llm.columns import free_name, without, word_blocks

#: Longer words are read in pieces of so many bytes.
PIECE = 24
#: Distinct words whose results a task remembers at a time.
_REMEMBERED = 400_000

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(w: Weights, side: str, codes: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states after each byte of ``codes`` (words x length), and what the way back needs."""
    size = w[f"{side}.state"].shape[0]
    h, states, saved = np.zeros((len(codes), size), np.float32), [], []
    for t in range(codes.shape[1]):
        x, g = w[f"{side}.byte"][codes[:, t]], h @ w[f"{side}.state"]
        gates = _sigmoid(x[:, : 2 * size] + g[:, : 2 * size])
        keep, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(x[:, 2 * size :] + reset * g[:, 2 * size :])
        saved.append((h, keep, reset, new, g[:, 2 * size :]))
        h = new + keep * (h - new)
        states.append(h)
    return np.stack(states, 1), saved


def _read_back(w: Weights, side: str, codes: np.ndarray, saved: list, d_states: np.ndarray, grads: Weights) -> None:
    """Backpropagation through time: adds the gradients of one direction."""
    state = w[f"{side}.state"]
    d_state, d_h, d_inputs = np.zeros_like(state), 0.0, []
    for t in reversed(range(codes.shape[1])):
        h, keep, reset, new, candidate = saved[t]
        d_h = d_h + d_states[:, t]
        d_new = d_h * (1 - keep) * (1 - new * new)
        d_keep = d_h * (h - new) * keep * (1 - keep)
        d_reset = d_new * candidate * reset * (1 - reset)
        d_g = np.concatenate([d_keep, d_reset, d_new * reset], 1)
        d_inputs.append(np.concatenate([d_keep, d_reset, d_new], 1))
        d_state += h.T @ d_g
        d_h = d_h * keep + d_g @ state.T
    hot = np.eye(256, dtype=np.float32)[codes[:, ::-1].T.ravel()]
    grads[f"{side}.state"], grads[f"{side}.byte"] = d_state, hot.T @ np.concatenate(d_inputs)


def position_probabilities(w: Weights, codes: np.ndarray) -> np.ndarray:
    """Probabilities (words x length x languages) for words of equal length."""
    ahead, _ = _read(w, "ahead", codes)
    back, _ = _read(w, "back", codes[:, ::-1])
    scores = np.concatenate([ahead, back[:, ::-1]], 2) @ w["out"] + w["bias"]
    scores = np.exp(scores - scores.max(2, keepdims=True))
    return scores / scores.sum(2, keepdims=True)


def loss_and_gradients(w: Weights, codes: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, Weights]:
    """Weighted mean cross entropy over all positions, with each word's label at every position."""
    ahead, saved_ahead = _read(w, "ahead", codes)
    back, saved_back = _read(w, "back", codes[:, ::-1])
    both = np.concatenate([ahead, back[:, ::-1]], 2)
    scores = both @ w["out"] + w["bias"]
    scores = np.exp(scores - scores.max(2, keepdims=True))
    p = scores / scores.sum(2, keepdims=True)
    share = (weight / weight.sum() / codes.shape[1])[:, None]
    right = p[np.arange(len(codes)), :, labels]
    d = p.copy()
    d[np.arange(len(codes)), :, labels] -= 1
    d *= share[:, :, None]
    grads = {"out": both.reshape(-1, both.shape[2]).T @ d.reshape(-1, d.shape[2]), "bias": d.sum((0, 1))}
    d_both, size = d @ w["out"].T, ahead.shape[2]
    _read_back(w, "ahead", codes, saved_ahead, d_both[:, :, :size], grads)
    _read_back(w, "back", codes[:, ::-1], saved_back, d_both[:, ::-1, size:], grads)
    return float(-(np.log(right + 1e-12) * share).sum()), grads


@dataclass
class LanguageModel:
    languages: list[str]
    weights: Weights


def _pieces(word: bytes) -> list[bytes]:
    return [word[i : i + PIECE] for i in range(0, len(word), PIECE)]


def _codes(words: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def new_weights(languages: int, size: int, seed: int = 7) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {"out": (2 * size, languages), "bias": (languages,)}
    for side in ("ahead", "back"):
        shapes |= {f"{side}.byte": (256, 3 * size), f"{side}.state": (size, 3 * size)}
    return {k: (rng.standard_normal(s) * 0.3 / max(1, s[0] ** 0.25)).astype(np.float32) for k, s in shapes.items()}


def train(examples: Sequence[tuple[bytes, str, float]], size: int = 16, epochs: int = 12, rate: float = 0.01, seed: int = 7) -> LanguageModel:
    """Fits a network to ``(word, language, weight)`` examples by Adam. Without examples it knows no language."""
    languages = sorted({x[1] for x in examples})
    w = new_weights(len(languages), size, seed)
    by_length: dict[int, list[tuple[bytes, int, float]]] = defaultdict(list)
    for word, language, weight in examples:
        for piece in _pieces(word):
            by_length[len(piece)].append((piece, languages.index(language), weight))
    batches, rng = [], np.random.default_rng(seed)
    for same in by_length.values():
        rng.shuffle(same := np.array(same, dtype=object))
        batches += [same[i : i + 512] for i in range(0, len(same), 512)]
    batches = [(_codes(b[:, 0]), b[:, 1].astype(int), b[:, 2].astype(np.float32)) for b in batches]
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    square = {k: np.zeros_like(v) for k, v in w.items()}
    steps, total = 0, max(1, epochs * len(batches))
    for _ in range(epochs):
        for i in rng.permutation(len(batches)):
            _, grads = loss_and_gradients(w, *batches[i])
            now, steps = rate * (1 - steps / total), steps + 1
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                w[k] -= (now * (mean[k] / (1 - 0.9**steps)) / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-8)).astype(np.float32)
    return LanguageModel(languages, w)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter, so that its language can be told."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def training_words(labelled: DataFrame, text: str = "text", lang: str = "lang", documents: int = 3000, words_per_language: int = 5000) -> list[tuple[bytes, str, float]]:
    """The most frequent words of each language in a sample of its labelled documents.

    Long words, such as whole sentences of a script without spaces, are counted
    in the pieces that they are read in.

    About ``documents`` different texts of each language are chosen by a hash,
    whatever the size of the table, and one at least, so that a rare language is
    learned too. At most ``words_per_language`` words of each language reach
    Spark's driver. Rows without language or without a letter are left out.
    """
    place = F.xxhash64(labelled[text]).bitwiseAND(F.lit((1 << 52) - 1))
    usable = labelled.where(labelled[lang].isNotNull() & has_letter(labelled[text])).select(
        labelled[lang].alias("lang"), labelled[text].alias("text"), place.alias("place"))
    share = F.least(documents / F.approx_count_distinct("place"), F.lit(1.0))
    last = F.greatest(F.min("place"), (share * float(1 << 52)).cast("long"))
    chosen = usable.join(F.broadcast(usable.groupBy("lang").agg(last.alias("last"))), "lang").where("place <= last")
    words = chosen.select("lang", "text").distinct().select("lang", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word"))
    code = F.col("word").cast("binary")
    starts = F.sequence(F.lit(1), F.octet_length("word"), F.lit(PIECE))
    pieces = words.where("word != ''").select("lang", F.explode(F.transform(starts, lambda i: F.substring(code, i, F.lit(PIECE)))).alias("word"))
    counts = pieces.groupBy("lang", "word").count()
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= words_per_language)
    return sorted((bytes(r["word"]), r["lang"], float(r["count"]) ** 0.5) for r in top.collect())


def pooled(texts: Iterator[pd.Series], model: LanguageModel) -> Iterator[np.ndarray]:
    """For each batch of texts, the mean probabilities over all positions of each text."""
    index: dict[bytes, int] = defaultdict(lambda: len(index))
    table = np.zeros((0, len(model.languages) + 1), np.float32)  # sums over a word's positions, and their number
    for batch in texts:
        if len(index) > _REMEMBERED:
            index.clear()
            table = table[:0]
        read = [[np.fromiter(map(index.__getitem__, b), np.int64, len(b)) for b in word_blocks((t or "").encode("utf-8", "surrogatepass"))] for t in batch]
        by_length: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for word in list(index)[len(table) :]:
            for piece in _pieces(word):
                by_length[len(piece)].append((index[word], piece))
        table = np.concatenate([table, np.zeros((len(index) - len(table), table.shape[1]), np.float32)])
        for length, pieces in by_length.items():
            for i in range(0, len(pieces), 4096):
                some = pieces[i : i + 4096]
                sums = position_probabilities(model.weights, _codes([p for _, p in some])).sum(1)
                np.add.at(table, [k for k, _ in some], np.c_[sums, np.full(len(some), length)])
        found = np.zeros((len(batch), table.shape[1]))
        for row, blocks in enumerate(read):
            for ids in blocks:
                found[row] += table[ids].sum(0, dtype=np.float64)
        yield found[:, :-1] / np.maximum(found[:, -1:], 1)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``, its pooled probability (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language. Added columns replace input columns of
    the same names.
    """
    if not model.languages:
        return docs.select(*without(docs, ["lang_pred", "score"]), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.pandas_udf("best int, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for p in pooled(batches, model):
            yield pd.DataFrame({"best": p.argmax(1).astype(np.int32), "score": np.clip(p.max(1), 0, 1)})

    found = free_name(docs, "found")
    read = docs.select(*without(docs, ["lang_pred", "score"]), has_letter(docs[text]).alias(f"{found}_letter"), predict(docs[text]).alias(found))
    names = F.lit(model.languages).cast("array<string>")
    letter = F.col(f"{found}_letter")
    return read.withColumns({
        "lang_pred": F.when(letter, F.get(names, F.col(found)["best"])).otherwise("und"),
        "score": F.when(letter, F.col(found)["score"]).otherwise(0.0),
    }).drop(found, f"{found}_letter")
