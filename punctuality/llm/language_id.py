"""Language identification by a bidirectional gated recurrent network over bytes.

Two recurrent layers read a text's bytes, one in each direction; both states
at a byte give that byte's language probabilities, and a document's are their
mean over all its bytes. The network is trained in numpy by backpropagation
through time on a bounded sample of labelled documents, and its few kilobytes
of weights are sent to the executors, which label whole texts.

Texts are read in pieces of a fixed number of bytes, side by side, so a long
document costs no more a byte than a short one. Each direction begins some bytes
outside a piece, and so knows at its edge what it would know without the cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from punctuality.llm.arrow_text import text_of, text_slices
from punctuality.llm.tables import TEXT, packed_with_text, read, text_column, unpacked, written

UNDETERMINED = "und"
UNITS = 8
PIECE_BYTES = 256
# Bytes on each side of a piece that are read with it, but labelled with their own piece.
CONTEXT_BYTES = 64
LANES = 2048
# The training sample: documents of each language, and bytes of each of them.
SAMPLE_DOCS = 400
SAMPLE_BYTES = 1024
TRAINING_STEPS = 300
TRAINING_LANES = 128
TRAINING_BYTES = 128
SEED = 7


class ByteLabeller:
    """The network's weights, its training and its use.

    For each direction: ``E`` (gate inputs of each byte value), ``U`` (gate
    inputs of the state) and ``W`` (class scores of the state). Gates come in
    the order update, reset, candidate.
    """

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = SEED):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.units = units

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.weights = {f"{k}{d}": v for d in "fb" for k, v in (("E", draw(3 * units, 256)), ("U", draw(3 * units, units)), ("W", draw(len(languages), units)))}
        self.weights["c"] = np.zeros((len(languages), 1), np.float32)

    def _step(self, d: str, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state of one direction, with the gates that made it."""
        n = self.units
        # Bytes never leave the table; "clip" spares numpy the check, which takes longer than the look-up.
        at_byte = self.weights[f"E{d}"].take(x, axis=1, mode="clip")
        at_state = self.weights[f"U{d}"] @ h
        gates = at_byte[: 2 * n]
        gates += at_state[: 2 * n]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update, reset = gates[:n], gates[n:]
        candidate = np.tanh(at_byte[2 * n :] + reset * at_state[2 * n :])
        return candidate + update * (h - candidate), update, reset, candidate, at_state[2 * n :]

    def _scores(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        scores = np.exp(self.weights["Wf"] @ forward + self.weights["Wb"] @ backward + self.weights["c"])
        scores /= scores.sum(axis=0)
        return scores

    def _gradients(self, pieces: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss over all positions of ``pieces`` (steps x lanes)."""
        w, n, (steps, lanes) = self.weights, self.units, pieces.shape
        states, kept = {}, {}
        for d, order in (("f", range(steps)), ("b", range(steps - 1, -1, -1))):
            h, states[d], kept[d] = np.zeros((n, lanes), np.float32), [None] * steps, [None] * steps
            for t in order:
                before, (h, *gates) = h, self._step(d, pieces[t], h)
                states[d][t], kept[d][t] = h, (before, *gates)
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        errors = []
        for t in range(steps):
            error = self._scores(states["f"][t], states["b"][t])
            error[labels, np.arange(lanes)] -= 1
            error /= steps * lanes
            errors.append(error)
            grads["c"] += error.sum(axis=1, keepdims=True)
        for d, order in (("f", range(steps - 1, -1, -1)), ("b", range(steps))):
            flow = np.zeros((n, lanes), np.float32)
            inputs = np.empty((steps, lanes, 3 * n), np.float32)
            for t in order:
                before, update, reset, candidate, at_state = kept[d][t]
                grads[f"W{d}"] += errors[t] @ states[d][t].T
                flow = flow + w[f"W{d}"].T @ errors[t]
                to_candidate = flow * (1 - update) * (1 - candidate**2)
                to_update = flow * (before - candidate) * update * (1 - update)
                to_reset = to_candidate * at_state * reset * (1 - reset)
                inputs[t] = np.concatenate((to_update, to_reset, to_candidate)).T
                to_state = np.concatenate((to_update, to_reset, to_candidate * reset))
                grads[f"U{d}"] += to_state @ before.T
                flow = flow * update + w[f"U{d}"].T @ to_state
            flat, x = inputs.reshape(-1, 3 * n), pieces.ravel()
            grads[f"E{d}"] = np.stack([np.bincount(x, flat[:, j], 256) for j in range(3 * n)]).astype(np.float32)
        return grads

    def train(self, texts: list[bytes], labels: list[int], steps: int = TRAINING_STEPS, lanes: int = TRAINING_LANES, seed: int = SEED) -> None:
        """Adam on random pieces; every language is drawn equally often."""
        rng = np.random.default_rng(seed)
        of = [[np.frombuffer(t, np.uint8) for t, k in zip(texts, labels) if k == c and t] for c in range(len(self.languages))]
        present = [c for c, own in enumerate(of) if own]
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1 if present else 0):
            drawn = rng.choice(present, lanes)
            pieces = np.empty((TRAINING_BYTES, lanes), np.int64)
            for lane, c in enumerate(drawn):
                text = of[c][rng.integers(len(of[c]))]
                at = rng.integers(max(1, len(text) - TRAINING_BYTES + 1))
                pieces[:, lane] = np.resize(text[at : at + TRAINING_BYTES], TRAINING_BYTES)
            rate = 0.02 * (1 - step / (steps + 1))
            for k, g in self._gradients(pieces, drawn).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean language probabilities of each text ``data[offsets[i]:offsets[i + 1]]`` over its bytes; zeros if empty."""
        sizes = np.diff(offsets)
        counts = -(-sizes // PIECE_BYTES)
        of = np.repeat(np.arange(len(sizes)), counts)
        starts = offsets[of] + PIECE_BYTES * (np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts))
        lengths = np.minimum(PIECE_BYTES, offsets[of + 1] - starts)
        reach = np.minimum(PIECE_BYTES + CONTEXT_BYTES, offsets[of + 1] - starts)
        total = np.zeros((len(sizes), len(self.languages)))
        longest_first = np.argsort(-reach, kind="stable")
        for first in range(0, len(of), LANES):
            at = longest_first[first : first + LANES]
            summed = self._lanes(data, starts[at], lengths[at], reach[at], starts[at] == offsets[of[at]])
            for c, row in enumerate(summed):
                total[:, c] += np.bincount(of[at], row, len(sizes))
        return total / np.maximum(sizes, 1)[:, None]

    def _lanes(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, reach: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """Sum of the probabilities at all bytes of each piece.

        The way back begins ``reach`` bytes after a piece's start, the way there
        ``CONTEXT_BYTES`` before it, or at it if the piece ``opens`` its text.
        Pieces come in falling order of ``reach``.
        """
        steps, lanes = int(reach[0]), len(starts)
        running = np.searchsorted(-reach, -np.arange(steps), side="left")  # lanes with a byte at each step
        labelled = np.searchsorted(-lengths, -np.arange(steps), side="left")
        places = starts[:, None] + np.arange(-CONTEXT_BYTES, steps)
        pieces = data[np.clip(places, 0, len(data) - 1)].T.astype(np.intp)
        before, pieces = pieces[:CONTEXT_BYTES], pieces[CONTEXT_BYTES:]
        forward, h = [], np.zeros((self.units, lanes), np.float32)
        for x in before if not opens.all() else ():
            h = self._step("f", x, h)[0]
        h[:, opens] = 0
        for t in range(int(lengths[0])):
            h = self._step("f", pieces[t, : labelled[t]], h[:, : labelled[t]])[0]
            forward.append(h)
        total = np.zeros((len(self.languages), lanes), np.float32)
        h = np.zeros((self.units, 0), np.float32)
        for t in range(steps - 1, -1, -1):
            if (new := running[t] - h.shape[1]) > 0:  # pieces whose reach ends here start their way back
                h = np.concatenate((h, np.zeros((self.units, new), np.float32)), axis=1)
            h = self._step("b", pieces[t, : running[t]], h)[0]
            if labelled[t]:
                total[:, : labelled[t]] += self._scores(forward[t], h[:, : labelled[t]])
        return total


def training_sample(labelled: DataFrame, text_col: str, lang_col: str, docs_per_language: int, bytes_per_doc: int) -> DataFrame:
    """``lang, text`` of at most ``docs_per_language`` different texts of each language, in the order of their hashes.

    Each gives one passage from a place that the hash picks. Only the share of
    hashes that surely holds enough texts is ranked, so a language with very
    many documents sends no more of them than a small one.
    """
    text, lang = labelled[text_col].cast("string"), labelled[lang_col].cast("string")
    rows = labelled.select(text.alias("text"), lang.alias("lang"), F.xxhash64(text).alias("order"))
    rows = rows.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    share = F.lit(4.0 * docs_per_language + 100) / F.approx_count_distinct("order")
    shares = written(rows.groupBy("lang").agg(share.alias("share")), "language-shares")
    place = F.shiftrightunsigned("order", 11).cast("double") * F.lit(2.0**-53)
    at = F.pmod("order", F.greatest(F.lit(1), F.length("text") - bytes_per_doc)).cast("int") + 1
    passages = rows.join(shares, "lang").where(place < F.col("share")).select("lang", "order", F.substring(F.col("text"), at, F.lit(bytes_per_doc)).alias("text"))
    best = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    return passages.distinct().withColumn("rank", best).where(F.col("rank") <= docs_per_language).select("lang", "text")


def train_labeller(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = SAMPLE_DOCS,
    bytes_per_doc: int = SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
) -> ByteLabeller:
    """A labeller for the languages of ``labelled``; rows without a text or a language teach nothing."""
    sample = sorted(tuple(r) for r in training_sample(labelled, text_col, lang_col, docs_per_language, bytes_per_doc).collect())
    languages = sorted({lang for lang, _ in sample})
    labeller = ByteLabeller(languages)
    labeller.train([t.encode() for _, t in sample], [languages.index(lang) for lang, _ in sample], steps)
    return labeller


def identify_languages(docs: DataFrame, labeller: ByteLabeller, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's mean probability over the whole text.

    A null text, one without a letter, and any text if no language was
    learned, gives ``und`` with score 0. The columns ``keep`` (default: all)
    stay; those named like a result are replaced.
    """
    rows, inside = packed_with_text(docs, text_col, keep)
    letters = F.coalesce(text_column(inside).rlike(r"\p{L}"), F.lit(False))
    rows = rows.select("*", letters.alias("_letters"), F.lit("").alias("_lang"), F.lit(0.0).alias("_score"))
    shared = docs.sparkSession.sparkContext.broadcast(labeller)
    names = [c for c in rows.columns if c != TEXT]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            known = batch.column("_letters").to_numpy(zero_copy_only=False) & bool(model.languages)
            found = np.full(batch.num_rows, UNDETERMINED, object)
            score = np.zeros(batch.num_rows)
            for first, end, data, offsets in text_slices(text_of(batch, inside)) if model.languages else ():
                chances = model.probabilities(data, offsets)
                found[first:end] = np.array(model.languages, object)[chances.argmax(axis=1)]
                score[first:end] = np.clip(chances.max(axis=1), 0, 1)
            found[~known], score[~known] = UNDETERMINED, 0
            out = {"_lang": pa.array(found, batch.schema.field("_lang").type), "_score": pa.array(score)}
            yield pa.RecordBatch.from_arrays([out.get(c, batch.column(c)) for c in names], names)

    labelled = rows.mapInArrow(label, rows.drop(TEXT).schema)
    return unpacked(labelled, F.col("_lang").alias("lang_pred"), F.col("_score").alias("score"))


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predicted languages of all documents, by a labeller that never saw a quarter of them.

    Returns ``doc_id, held_out, lang_pred, score``. A document is held out if
    its id's CRC-32 leaves 2 when divided by 4, so the accuracy on new texts
    can be read from the result. A null id is not held out, and teaches nothing.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labeller = train_labeller(docs.where(~held_out))
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return identify_languages(rows, labeller, keep=["doc_id", "held_out"])


def held_out_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return held_out_languages(read(spark, tables_dir, "documents"))
