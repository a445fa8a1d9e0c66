"""Two character-level Markov models that distinguish random strings from ordinary identifiers.

Training counts transitions with Spark, and scoring is a column expression.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    get,
    greatest,
    initcap,
    inline,
    instr,
    length,
    lit,
    md5,
    pmod,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from farelake.functions.hashing import SEED
from farelake.llm.corpus import text_or_empty
from farelake.llm.expressions import constant_array, let, total
from farelake.session import get_parallelism

# The models' alphabet, grouped by character class. All other characters map to state 0.
CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-",
    "+/",
)
ALPHABET = "".join(CHAR_CLASSES)
NUM_STATES = len(ALPHABET) + 1

_CHAR_CLASS_BY_STATE = [
    -1,
    *(class_id for class_id, chars in enumerate(CHAR_CLASSES) for _ in chars),
]
_BACK_OFF = 0.3
_TOKEN = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of random versus ordinary strings for each state transition."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit the model on rows of (``sample`` string, ``is_random`` boolean), ignoring nulls.

        Collects at most ``2 * NUM_STATES**2`` counts to the driver. If either label is missing,
        every string scores 0.
        """
        transitions = samples.dropna(subset=["sample", "is_random"]).select(
            "is_random", explode(_transitions(col("sample"))).alias("move")
        )
        counts = {False: Counter(), True: Counter()}
        for is_random, transition, count in (
            transitions.groupBy("is_random", "move").count().collect()
        ):
            counts[is_random][divmod(transition, NUM_STATES)] = count
        if not all(counts.values()):
            return cls((0.0,) * NUM_STATES**2)
        pairs = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
        )
        return cls(
            tuple(math.log(p_random / p_ordinary) for p_random, p_ordinary in pairs)
        )

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per transition; positive favours the random model."""
        ratio_lookup = constant_array(
            (round(ratio, 4) for ratio in self.log_ratios), "double"
        )
        ratios = transform(
            _transitions(token), lambda transition: get(ratio_lookup, transition)
        )
        return total(ratios, "double") / greatest(length(token) - 1, lit(1))


def labelled_samples(
    docs: DataFrame, max_documents: int = 200, seed: int = SEED
) -> DataFrame:
    """Generate labelled training data from the ``max_documents`` texts with the lowest hashes.

    Texts are deduplicated, and those without an ASCII letter or digit are excluded.
    Ordinary samples are words and adjacent word pairs formatted as identifiers or paths. Random
    samples are their digests in hexadecimal, Base64, URL-safe Base64 and upper-case variants.
    """
    texts = docs.select(text_or_empty().alias("text"))
    sample_hash = xxhash64(lit(seed), "text")
    has_tokens = col("text").rlike(_TOKEN)
    hashes = texts.filter(has_tokens).select(sample_hash.alias("draw")).distinct()
    (hash_cutoff,) = (
        hashes.orderBy("draw").limit(max_documents).agg(F.max("draw")).first()
    )
    candidates = texts.filter((sample_hash <= lit(hash_cutoff)) & has_tokens).distinct()
    sampled = candidates.orderBy(sample_hash, "text").limit(max_documents)
    tokens = regexp_extract_all("text", lit(_TOKEN), 0)
    bigrams = let(tokens, lambda t: transform(t, lambda _, i: F.slice(t, i + 1, 2)))
    repartitioned = sampled.repartition(get_parallelism(docs.sparkSession), "text")
    pairs = repartitioned.select(explode(bigrams).alias("pair"))
    joined = array_join("pair", " ")
    digest = md5(joined)
    base64 = substring(F.base64(unhex(digest)), 1, 21)
    ordinary_variants = array(
        *(
            array_join("pair", separator)
            for separator in ("", "", "_", "-", "---", "/")
        ),
        replace(initcap(joined), lit(" ")),
        upper(array_join("pair", "_")),
        concat(array_join("pair", "_"), lit("_"), pmod(F.hash(joined), lit(10_000))),
    )
    url_safe = translate(base64, "+/", "-_")
    random_variants = array(digest, upper(digest), base64, url_safe, upper(base64))
    rows = (
        struct(
            get(variants, pmod(F.hash("pair"), size(variants))).alias("sample"),
            lit(variants is random_variants).alias("is_random"),
        )
        for variants in (ordinary_variants, random_variants)
    )
    return pairs.select(inline(array(*rows)))


def _transitions(token: Column) -> Column:
    def encode_transitions(states: Column) -> Column:
        next_states = F.slice(states, 2, size(states))
        return transform(
            next_states, lambda state, i: get(states, i) * NUM_STATES + state
        )

    return let(
        transform(split(token, ""), lambda c: instr(lit(ALPHABET), c)),
        encode_transitions,
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Estimate transition probabilities, with character-class smoothing for unseen pairs."""
    state_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    class_sizes = Counter(_CHAR_CLASS_BY_STATE)
    for (src, dst), count in counts.items():
        state_totals[src] += count
        class_counts[_CHAR_CLASS_BY_STATE[src], _CHAR_CLASS_BY_STATE[dst]] += count
        class_totals[_CHAR_CLASS_BY_STATE[src]] += count

    def estimate_probability(src: int, dst: int) -> float:
        src_class = _CHAR_CLASS_BY_STATE[src]
        dst_class = _CHAR_CLASS_BY_STATE[dst]
        p_class = (class_counts[src_class, dst_class] + 1) / (
            class_totals[src_class] + len(class_sizes)
        )
        p_backoff = p_class / class_sizes[dst_class]
        p_state = (counts[src, dst] + p_backoff) / (state_totals[src] + 1)
        return _BACK_OFF * p_backoff + (1 - _BACK_OFF) * p_state

    return [
        estimate_probability(src, dst)
        for src in range(NUM_STATES)
        for dst in range(NUM_STATES)
    ]
