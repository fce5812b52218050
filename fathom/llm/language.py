"""Language of a text by Kneser-Ney character models, with calibrated rejection."""

from __future__ import annotations

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.encoding import blocks
from fathom.llm.memory import releasing
from fathom.llm.stored import documents_in, stored
from fathom.llm.words import mixed
from fathom.session import limit_batches, scratch_path

#: A word: a run of letters of any script.
WORD = re.compile(r"[^\W\d_]+")
#: Characters in an n-gram.
ORDER = 4
#: Files of a model that a Python worker keeps open.
OPEN_FILES = 1024
#: Texts that a task works on at a time.
TEXTS = 500
#: Distinct words whose scores a task remembers.
KNOWN_WORDS = 500_000
#: Standard deviations above a language's usual cross-entropy that are rejected.
REJECT_AT = 10.0
#: Odd multiplier of the rolling hash of characters.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> Iterator[str]:
    found = chain.from_iterable(WORD.findall(block.lower()) for block in blocks(text or ""))
    # The pattern also takes numerals such as ½ and Ⅷ, which no text has in ASCII.
    return found if text is None or text.isascii() else (w for w in found if w.isalpha() or any(map(str.isalpha, w)))


def gram_counts(labelled: DataFrame) -> DataFrame:
    """How often each n-gram of characters stands in the words of each language.

    Every task counts words first and n-grams of distinct words after, so that
    one row per language and n-gram leaves it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            found: dict[str, Counter] = defaultdict(Counter)
            for begin in range(0, batch.num_rows, TEXTS):
                for lang, text in zip(*(column.to_pylist() for column in batch.slice(begin, TEXTS).columns)):
                    found[lang].update(words(text))
            for lang, counts in found.items():
                own = grams[lang]
                for word, n in counts.items():
                    padded = " " * (ORDER - 1) + word + " "
                    for begin in range(len(word) + 1):
                        own[padded[begin:begin + ORDER]] += n
        for lang, counts in grams.items():
            yield pa.record_batch([pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.string()),
                                   pa.array(list(counts.values()), pa.int64())], names=["lang", "gram", "n"])

    limit_batches(labelled.sparkSession)
    return labelled.select("lang", "text").mapInArrow(releasing(count), "lang string, gram string, n bigint") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def hashes(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length up to ``order``, the hash of the characters that end at each place."""
    ending = [codes.astype(np.uint64) + np.uint64(1)]
    for _ in range(order - 1):
        before = np.concatenate([np.zeros(1, np.uint64), ending[-1][:-1]])
        ending.append(before * MULTIPLIER + ending[0])
    return ending


def hash_of(grams: list[str], size: int) -> np.ndarray:
    """Hashes of n-grams of ``size`` characters."""
    if not size or not grams:
        return np.zeros(len(grams), np.uint64)
    return hashes(np.frombuffer("".join(grams).encode("utf-32-le"), "<u4"), size)[-1][size - 1::size]


def keys_of(ending: np.ndarray, size: int, languages: np.ndarray, context: bool) -> np.ndarray:
    """Keys in a model's files: of n-grams of ``size``, or of the contexts before their last character."""
    tags = (languages.astype(np.uint64) * np.uint64(ORDER + 1) + np.uint64(size)) * np.uint64(2) + np.uint64(context)
    return mixed(ending ^ mixed(tags + np.uint64(1))).view(np.int64)


@lru_cache(maxsize=OPEN_FILES)
def opened(folder: str, name: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of a model's file and their two values, mapped into memory if the folder is mounted."""
    store, root = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        store = fs.LocalFileSystem(use_mmap=True)
    with store.open_input_file(f"{root}/{name}") as file:
        data = file.read_buffer()
    return np.frombuffer(data, "<i8", size), np.frombuffer(data, "<f4", 2 * size, 8 * size).reshape(-1, 2)


@dataclass
class LanguageModel:
    """Interpolated Kneser-Ney smoothing over files of sorted hashes in a shared folder.

    An n-gram's values are its discounted count and 0, those of a context its
    total count and the weight of the shorter n-gram.  ``files`` are in the
    order of their keys: first key, name and number of keys.
    """

    languages: list[str]
    characters: int
    folder: str
    files: list[tuple[int, str, int]]

    @classmethod
    def fit(cls, counts: DataFrame) -> LanguageModel | None:
        """Learn from all of ``lang``, ``gram``, ``n``; None if there are none.

        Only the longest n-grams use their counts.  A shorter one counts the
        different characters that stand before it.
        """
        levels = [stored(counts.select("lang", "gram", F.col("n").cast("double").alias("n")), "gram-counts")]
        for _ in range(ORDER - 1):
            levels.append(levels[-1].groupBy("lang", F.expr("substring(gram, 2)").alias("gram"))
                          .agg(F.count("*").cast("double").alias("n")))
        grams = levels[0]
        for level in levels[1:]:
            grams = grams.union(level)
        grams = stored(grams.withColumn("size", F.length("gram")), "grams")
        seen = grams.groupBy("lang", "size").agg(
            F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()
        if not seen:
            return None
        languages = sorted({r.lang for r in seen})
        numbers = {lang: number for number, lang in enumerate(languages)}
        discounts = np.zeros((len(languages), ORDER + 1))
        for r in seen:
            discount = r.once / (r.once + 2 * r.twice) if r.once else 0.5
            discounts[numbers[r.lang], r.size] = min(max(discount, 0.1), 0.9)
        characters = grams.where("size = 1").select("gram").distinct().count()

        def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = np.array([numbers[x] for x in batch.column(0).to_pylist()], np.int64)
                texts = np.array(batch.column(1).to_pylist(), object)
                sizes, n, kinds = (batch.column(i).to_numpy() for i in (2, 3, 4))
                for size in np.unique(sizes):
                    for context in (False, True):
                        at = np.flatnonzero((sizes == size) & ((kinds > 0) == context))
                        discount = discounts[own[at], size]
                        keys = keys_of(hash_of(list(texts[at]), size - context), size, own[at], context)
                        values = (n[at], discount * kinds[at] / n[at]) if context else (n[at] - discount, kinds[at])
                        yield pa.record_batch([pa.array(keys), *(pa.array(x, pa.float32()) for x in values)],
                                              names=["key", "one", "two"])

        contexts = grams.groupBy("lang", F.expr("left(gram, size - 1)").alias("gram"), "size").agg(
            F.sum("n").alias("n"), F.count("*").cast("double").alias("kinds"))
        entries = stored(grams.select("lang", "gram", "size", "n", F.lit(0.0).alias("kinds")).union(contexts)
                         .mapInArrow(keyed, "key bigint, one float, two float"), "model-entries")
        folder = scratch_path(counts.sparkSession, "language-model")
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = [[x.to_numpy() for x in batch.columns] for batch in batches if batch.num_rows]
            if table:
                keys, one, two = (np.concatenate(x) for x in zip(*table))
                store, root = fs.FileSystem.from_uri(folder)
                with store.open_output_stream(f"{root}/{(name := uuid.uuid4().hex)}", compression=None) as stream:
                    stream.write(keys.astype("<i8").tobytes())
                    stream.write(np.column_stack([one, two]).astype("<f4").tobytes())
                yield pa.record_batch([pa.array(keys[:1]), pa.array([name]), pa.array([len(keys)], pa.int64())],
                                      names=["first", "name", "size"])

        files = (entries.repartitionByRange("key").sortWithinPartitions("key")
                 .mapInArrow(write, "first bigint, name string, size bigint").collect())
        return cls(languages, characters, folder, sorted(map(tuple, files)))

    def values(self, keys: np.ndarray) -> np.ndarray:
        """The two values of each key, 0 if it is unknown."""
        wanted, back = np.unique(keys, return_inverse=True)
        result = np.zeros((len(wanted), 2))
        cuts = [*np.searchsorted(wanted, [first for first, *_ in self.files]), len(wanted)]
        for (_, name, size), begin, end in zip(self.files, cuts, cuts[1:]):
            if begin < end:
                held, values = opened(self.folder, name, size)
                at = np.minimum(np.searchsorted(held, wanted[begin:end]), size - 1)
                result[begin:end] = np.where((held[at] == wanted[begin:end])[:, None], values[at], 0)
        return result[back.reshape(keys.shape)]

    def score(self, found: list[str]) -> np.ndarray:
        """Per word: log-likelihood in each language, then the characters predicted."""
        padding = ORDER - 1
        text = "".join(" " * padding + word + " " for word in found)
        lengths = np.array([len(word) + 1 for word in found])
        begins = np.cumsum(lengths + padding) - lengths - padding
        predicted = np.ones(len(text), bool)
        predicted[(begins[:, None] + np.arange(padding)).ravel()] = False
        ending = hashes(np.frombuffer(text.encode("utf-32-le"), "<u4"), ORDER)
        places = np.flatnonzero(predicted)
        # Equal n-grams have equal chances, so each is looked up once.
        _, first, back = np.unique(ending[-1][places], return_index=True, return_inverse=True)
        places, languages = places[first], np.arange(len(self.languages))
        chances = np.full((len(places), len(languages)), 1 / self.characters)
        for size in range(1, ORDER + 1):
            before = ending[size - 2][places - 1] if size > 1 else np.zeros(len(places), np.uint64)
            total, weight = np.moveaxis(self.values(keys_of(before[:, None], size, languages, True)), -1, 0)
            count = self.values(keys_of(ending[size - 1][places][:, None], size, languages, False))[..., 0]
            chances = count / np.maximum(total, 1) + np.where(total > 0, weight, 1) * chances
        return np.column_stack([np.add.reduceat(np.log(chances)[back], np.cumsum(lengths) - lengths), lengths])


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fit a model to ``text`` and ``lang``; None if no labelled text has a letter.

    All n-grams of all labelled documents count, however rare.
    """
    return LanguageModel.fit(gram_counts(labelled.where("lang IS NOT NULL AND text IS NOT NULL")))


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score``, ``entropy`` and ``n_letters`` to ``docs``.

    The language with the lowest cross-entropy per character wins; ``score`` is
    its share of the likelihoods per character of all languages.  A text that
    is NULL or has no letter, or any text without a model, is ``und`` with
    score 0 and a NULL entropy.  Whole texts count; nothing but the text does.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score", "entropy", "n_letters")]
    # Texts are most of a row's size, so one that stays among the columns is not sent to Python twice.
    sent = columns if text in columns else [*columns, text]
    place = sent.index(text)
    rows = docs.select(*[F.col(f"`{c}`") for c in sent])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        scores = np.empty((0, len(model.languages) + 1)) if model else None
        for part in (batch.slice(at, TEXTS) for batch in batches for at in range(0, batch.num_rows, TEXTS)):
            names, values, entropies, letters = [], [], [], []
            found = [list(words(x)) if model else [] for x in part.column(place).to_pylist()]
            if len(known) > KNOWN_WORDS:
                known, scores = {}, scores[:0]
            if new := list(set(chain.from_iterable(found)) - known.keys()):
                known.update(zip(new, range(len(known), len(known) + len(new))))
                scores = np.concatenate([scores, model.score(new)])
            for own in found:
                if not own:
                    names, values = names + ["und"], values + [0.0]
                    entropies, letters = entropies + [None], letters + [0]
                    continue
                total = scores[np.fromiter(map(known.__getitem__, own), np.int64, len(own))].sum(axis=0)
                entropy = -total[:-1] / total[-1]
                best = int(entropy.argmin())
                names.append(model.languages[best])
                values.append(float(1 / np.exp(entropy[best] - entropy).sum()))
                entropies.append(float(entropy[best]))
                letters.append(int(total[-1]) - len(own))
            yield pa.record_batch([*part.columns[:len(columns)], pa.array(names, pa.string()), pa.array(values, pa.float64()),
                                   pa.array(entropies, pa.float64()), pa.array(letters, pa.int64())],
                                  names=[*columns, "lang_pred", "score", "entropy", "n_letters"])

    limit_batches(docs.sparkSession)
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns)
    return rows.mapInArrow(releasing(predict), f"{schema}, lang_pred string, score double, entropy double, n_letters bigint")


def calibrated(found: DataFrame, label: str = "lang") -> DataFrame:
    """Per language, what is usual for texts whose label is right: ``usual``
    entropy, its variance ``between`` texts, and ``within`` a text per letter."""
    right = found.where(F.col("lang_pred") == F.col(label))
    usual = right.groupBy("lang_pred").agg(
        F.avg("entropy").alias("usual"), F.var_pop("entropy").alias("between"), F.avg("n_letters").alias("n"),
        F.avg(F.col("n_letters") * F.col("entropy")).alias("n1"),
        F.avg(F.col("n_letters") * F.col("entropy") ** 2).alias("n2"))
    return usual.select(F.col("lang_pred").alias("usual_lang"), "usual", "between",
                        (F.col("n2") - 2 * F.col("usual") * F.col("n1") + F.col("usual") ** 2 * F.col("n"))
                        .alias("within"))


def is_rejected(reject_at: float = REJECT_AT) -> Column:
    """Whether no learned language explains the text: its cross-entropy lies far
    above what is usual for a text of its length, or it has no letters."""
    above = F.greatest(F.col("entropy") - F.col("usual"), F.lit(0.0))
    spread = F.col("between") + F.col("within") / F.col("n_letters")
    return F.col("entropy").isNull() | F.coalesce(above ** 2 > reject_at ** 2 * spread, F.lit(False))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of all ids that models do not learn from; a NULL id is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def known_languages(docs: DataFrame) -> DataFrame:
    """Documents of a corpus in a language that its own labelled part teaches.

    The model learns from ``text`` and ``lang`` of documents that are not held
    out.  Rejected documents go; all columns stay.  If nothing is labelled, no
    language is known and nothing is kept.
    """
    model = train(docs.where(~held_out()))
    usual = stored(calibrated(identify(docs.select("text", "lang"), model)), "usual-entropy")
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = identify(docs.select(others.alias("row"), "text"), model)
    return (found.join(F.broadcast(usual), F.col("lang_pred") == F.col("usual_lang"), "left").where(~is_rejected())
            .select(*["text" if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns]))


def document_languages_from(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = documents_in(spark, folder).select("doc_id", "text", "lang")
    model = train(docs.where(~held_out()))
    found = identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "entropy", "n_letters")
