"""I-Match fingerprints with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004).

Very common terms tell documents apart poorly and very rare ones are mostly noise, so only terms in
a band of inverse document frequency count. A signature is the hash of a text's sorted distinct
terms within a lexicon. One changed term breaks it; random subsets of the lexicon give further
signatures, each of which survives the changes that miss its subset. A text with too few terms in
the band is topped up from a secondary lexicon. Everything is built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    first,
    flatten,
    getbit,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orderlake.functions.binding import expand_struct_once, let
from orderlake.llm.corpus import ROW_KEY, Corpus
from orderlake.operators.lookup import join_lookup
from orderlake.scratch import stored

# Terms in at most one of 50 distinct texts and at least one of 10,000.
IDF_BAND = (log(50), log(10_000))

# A text is signed by at least this many of its distinct terms, and at least this share of them.
MIN_TERMS = 8
MIN_SHARE = 1 / 3

# A lexicon of up to this many terms, at 16 bytes each, is broadcast. A larger one is shuffled.
MAX_BROADCAST_TERMS = 2_000_000

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Terms are taken by rank. Between these two come the common terms, ranked by their frequency.
_IN_BAND, _RARE = 0, 2**63 - 1


class Lexicon:
    """The terms of a corpus whose ln(documents / documents with the term) lies in ``idf_band``.

    Terms are runs of letters and digits in lower case, held as 64-bit hashes. Equal texts count as
    one document, so copies cannot push their own terms out of the band.

    A large group of near copies still can. A text whose terms in the band fall short of
    ``MIN_TERMS`` or ``MIN_SHARE`` therefore takes the missing ones from the secondary lexicon:
    first the terms too common for the band, least frequent first, then rare and unknown ones.
    Taking only what is missing keeps near copies alike on either side of that limit.

    Rare terms are not stored, so the band's upper end bounds both lexicons whatever the size of the
    corpus: they have at most e^idf times the distinct terms of an average document.

    The subsets are the whole lexicon and, ``chains`` times over, a random half of it, a random half
    of that, and so on for ``halvings`` steps. Large subsets notice small edits, and small ones
    still match after large edits of long texts. Each term has a random ``code``, which sorts it and
    has one bit for each halving.
    """

    def __init__(
        self,
        docs: DataFrame,
        idf_band: tuple[float, float] = IDF_BAND,
        chains: int = 6,
        halvings: int = 10,
        seed: int = 0,
        broadcast_terms: int = MAX_BROADCAST_TERMS,
    ) -> None:
        if min(chains, halvings) < 1 or chains * halvings > 63:
            raise ValueError("there must be from 1 to 63 halvings in all")
        corpus = Corpus(docs)
        texts = corpus.rows.select(corpus.text.alias("text")).distinct()
        counts = texts.select(explode(_term_hashes(col("text"))).alias("term")).groupBy(
            "term"
        )
        total = corpus.rows.select("variant").distinct().count()
        idf = F.log(lit(total) / col("count"))
        lowest, highest = idf_band
        rank = when(idf >= lowest, _IN_BAND).otherwise(col("count")).alias("rank")
        self._ranks = stored(
            counts.count().filter(idf <= highest).select("term", rank), "lexicon"
        )
        self._code = xxhash64(lit(seed), "term").alias("code")
        self.terms = self._ranks.filter(col("rank") == _IN_BAND).select(
            "term", self._code
        )
        self._chains, self._halvings = chains, halvings
        self._fits_in_memory = self._ranks.count() <= broadcast_terms

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add each text's ``signatures``, which need not come from the lexicon's corpus.

        There is one for each subset, null if the text has no term in it. A text without any
        letter or digit gets its own hash as first signature, and so resembles only its copies; null
        and empty texts are such copies. Equal texts have equal signatures. See ``corpus`` for
        repeated rows and further columns.
        """
        corpus = Corpus(docs)
        signed = self.signatures(
            corpus.rows.select(*ROW_KEY, corpus.text.alias("text")), ROW_KEY
        )
        return corpus.result(
            corpus.rows.join(signed, ROW_KEY), signatures=col("signatures")
        )

    def signatures(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """As ``fingerprint``, but ``signatures`` replace the ``text``, which is not moved.

        There is one row for each distinct ``keys`` and text. Other columns must follow from those.
        """
        others = [name for name in texts.columns if name != "text"]
        stand_ins = [f"key_{number}" for number in range(len(keys))]
        text = coalesce("text", lit(""))
        # A last, null term matches nothing. It keeps a text without terms in the result, and it
        # alone carries the row.
        parsed = struct(
            struct(*others).alias("row"),
            xxhash64(text).alias("whole"),
            array_append(_term_hashes(text), lit(None).cast("long")).alias("terms"),
        )
        renamed = (col(key).alias(stand_in) for key, stand_in in zip(keys, stand_ins))
        terms = (
            texts.select(*renamed, expand_struct_once(parsed))
            .select(*stand_ins, "whole", "row", explode("terms").alias("term"))
            .withColumn("row", when(isnull("term"), col("row")))
        )
        if self._fits_in_memory:
            marked = terms.join(broadcast(self._ranks), "term", "left")
        else:
            marked = join_lookup(terms, self._ranks, "term")

        signatures = let(self._chosen_codes(), self._sign)
        return (
            marked.groupBy(*stand_ins, "whole")
            .agg(first("row", True).alias("row"), signatures.alias("signatures"))
            .select("row.*", "signatures")
        )

    def _chosen_codes(self) -> Column:
        """Aggregate a text's ranked terms to the sorted codes of those that sign it."""
        rank = when(isnotnull("term"), coalesce("rank", lit(_RARE)))
        in_band = collect_list(when(rank == _IN_BAND, self._code))
        spare = collect_list(when(rank != _IN_BAND, struct(rank, self._code)))

        # A repeated row brings each of its terms again, the null one too.
        repeats = count_if(isnull("term"))
        wanted = greatest(ceil(count("term") / repeats * MIN_SHARE), lit(MIN_TERMS))
        missing = (wanted * repeats - size(in_band)).cast("int")
        topped_up = concat(in_band, F.slice(sort_array(spare), 1, missing)["code"])
        return array_distinct(
            sort_array(when(missing > 0, topped_up).otherwise(in_band))
        )

    def _sign(self, codes: Column) -> Column:
        def signature(subset: Column) -> Column:
            return when(size(subset) > 0, xxhash64(subset))

        def chain(subset: Column, bit: Column, steps: int) -> Column:
            def onward(half: Column) -> Column:
                rest = [chain(half, bit + 1, steps - 1)] if steps > 1 else []
                return concat(array(signature(half)), *rest)

            return let(F.filter(subset, lambda code: getbit(code, bit) == 1), onward)

        first_bits = lit([number * self._halvings for number in range(self._chains)])
        chains = transform(first_bits, lambda bit: chain(codes, bit, self._halvings))
        return concat(array(coalesce(signature(codes), "whole")), flatten(chains))


def signature_similarity(one: Column, other: Column) -> Column:
    """The share of equal signatures, among the subsets in which either text has a term."""
    compared = array_compact(
        zip_with(
            one, other, lambda a, b: when(coalesce(a, b).isNotNull(), a.eqNullSafe(b))
        )
    )
    return size(F.filter(compared, lambda equal: equal)) / size(compared)


def format_signatures(signatures: Column) -> Column:
    """Signatures as hex numbers between colons, with nothing in the place of a missing one."""
    digits = transform(signatures, lambda value: lower(lpad(F.hex(value), 16, "0")))
    return array_join(digits, ":", "")


def _term_hashes(text: Column) -> Column:
    found = regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)
    return array_distinct(transform(found, lambda term: xxhash64(term)))
