"""Personal data replaced by keyed surrogates of the same type and format.

Each distinct value found in the corpus gets one surrogate, so a person or address
stays the same throughout, and different values stay different: surrogates that
meet each other or a real value are drawn again. Values are compared without their
spelling: cards and phone numbers by their digits, phone numbers without the country
code, and names word by word without the title. Each mention then keeps its own
separators, country code and title, and with the title the gender it implies.
Digits stay digits, letters stay letters of the same case, network addresses and
card numbers stay valid, and a name keeps its script. Without the key, surrogates
cannot be traced back. All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import stored

_TITLE = r"(?:Mrs?|Ms|Miss|Mme|Mlle|Dr|Prof|Sra?|Herrn?|Frau|Monsieur|Madame|Señora?|Господин|Госпожа)\.?(?: (?:Dr|Prof)\.?)*"
_BEFORE_NAME = r"\p{Lu}\.|van|von|der|den|de|la|du|di|del"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+(?:-\p{Lu}\p{L}+)*"
#: Country codes of one and two digits; all others have three.
_COUNTRY = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"

#: Kinds of personal data, in the order in which they are tried at a place in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![\w.+-]))[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "access_key": r"\bAKIA[0-9A-Z]{16}\b",
    "hex_secret": r"\b[0-9a-f]{40}\b",
    "card": r"\b(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})\b",
    "ip": r"\b(?:\d{1,3}\.){3}\d{1,3}\b",
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|\d{3}[.-]\d{3}[.-]\d{4})\b",
    "name": rf"{_TITLE}(?:(?: (?:{_BEFORE_NAME}))* {_NAME}){{1,3}}",
}


def _either(*kinds: str) -> str:
    return "|".join(f"(?:{PATTERNS[kind]})" for kind in kinds)


#: All kinds in one pattern. All but some phone numbers start at a word or right after the last match, which spares most places in a text.
ANY = (
    rf"(?:\G|(?<!\w))(?:{_either('email')}"
    rf"|(?=[0-9a-fA])(?:{_either('access_key', 'hex_secret', 'card', 'ip', 'phone')})"
    rf"|(?=[MHFSDPГ])(?:{_either('name')}))|(?=[+(]){_either('phone')}"
)

#: Syllables of surrogate names, by script.
SYLLABLES = {"latin": "ba de fi go lu ma ne ri so ta ve zo ka le mi no".split(), "cyrillic": "ба де фи го лу ма не ри со та ве зо ка ле ми но".split()}


def _kind(value: Column) -> Column:
    kinds = [F.when(F.regexp_like(value, F.lit(f"^(?:{pattern})$")), F.lit(kind)) for kind, pattern in PATTERNS.items()]
    return F.coalesce(*kinds)


def _number(digest: Column, i: Column) -> Column:
    """A number from 0 to 65535 for place ``i``, from a digest of 64 hexadecimal digits."""
    return F.conv(F.substring(digest, (i % 60 + 1).cast("int"), F.lit(4)), 16, 10).cast("int")


def _pick(letters: str, n: Column) -> Column:
    return F.substring(F.lit(letters), (n % len(letters) + 1).cast("int"), F.lit(1))


def _same_format(value: Column, digest: Column, lower: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """Every digit and letter replaced by another of its kind; the rest stays."""

    def other(c: Column, i: Column) -> Column:
        n = _number(digest, i)
        digit = F.when(i < 2, _pick("123456789", n)).otherwise(_pick("0123456789", n))
        return (
            F.when(c.rlike("^[0-9]$"), digit)
            .when(c.rlike("^[A-Z]$"), _pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", n))
            .when(c.rlike(r"^\p{L}$"), _pick(lower, n))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _with_check_digit(body: Column) -> Column:
    """A card number from all its digits but the last, which satisfies the Luhn sum."""
    doubled = F.transform(F.split(F.reverse(body), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2).otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def _name(value: Column, digest: Column, draw: Column) -> Column:
    """A made-up name of the same script; later draws are longer."""

    def made(script: str) -> Column:
        pool = F.array(*map(F.lit, SYLLABLES[script]))
        parts = F.transform(F.sequence(F.lit(0), draw + 2), lambda i: F.get(pool, _number(digest, i * 4) % len(SYLLABLES[script])))
        return F.initcap(F.array_join(parts, ""))

    return F.when(value.rlike(r"\p{IsCyrillic}+$"), made("cyrillic")).otherwise(made("latin"))


def _surrogate(key: str) -> Column:
    """The surrogate of ``core`` (of ``kind``) in its present ``draw``."""
    core = F.col("core")
    digest = F.sha2(F.concat_ws("\u0000", F.lit(key), "kind", "core", F.col("draw").cast("string"), F.lit(key)), 256)
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_number(digest, i * 4) % 254 + 1).cast("string")), ".")
    last_label = F.concat(F.lit("."), F.substring_index(core, ".", -1))
    before_it = F.substring(core, F.lit(1), F.length(core) - F.length(last_label))
    # Where all addresses of a short format are taken, later draws grow.
    longer = F.translate(F.substring(digest, F.lit(1), F.greatest(F.col("draw") - 2, F.lit(0))), "0123456789", "ghijklmnop")
    # The first two digits of a card tell its brand.
    card = F.concat(F.substring(core, 1, 2), _same_format(F.substring(core, F.lit(3), F.length(core) - 3), digest))
    return (
        F.when(F.col("kind") == "email", F.concat(longer, _same_format(before_it, digest), last_label))
        .when(F.col("kind") == "access_key", F.concat(F.lit("AKIA"), _same_format(F.substring(core, F.lit(5), F.lit(16)), digest)))
        .when(F.col("kind") == "hex_secret", F.substring(digest, 1, 40))
        .when(F.col("kind") == "card", _with_check_digit(card))
        .when(F.col("kind") == "ip", octets)
        .when(F.col("kind") == "phone", _same_format(core, digest))
        .otherwise(_name(core, digest, F.col("draw")))
    )


def _drawn(cores: DataFrame, key: str) -> DataFrame:
    """(core, kind, surrogate) for distinct cores; no surrogate equals another one or a core of the corpus."""
    fresh = cores.select("core", "kind").distinct().withColumn("draw", F.lit(0))
    settled: list[DataFrame] = []
    taken = fresh.select(F.col("core").alias("surrogate")).distinct()
    while True:
        drawn = stored(fresh.withColumn("surrogate", _surrogate(key)), "surrogates")
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("core", "kind")).alias("first")).select("surrogate", "first.*").join(taken, "surrogate", "left_anti")
        settled.append(drawn.join(first, ["surrogate", "core", "kind"], "left_semi").select("core", "kind", "surrogate"))
        fresh = stored(drawn.join(first, ["surrogate", "core", "kind"], "left_anti").select("core", "kind", (F.col("draw") + 1).alias("draw")), "redrawn")
        if fresh.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        taken = taken.unionByName(first.select("surrogate"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by others in turn."""

    def other(c: Column, i: Column) -> Column:
        place = F.length(_digits(F.substring(value, F.lit(1), i + 1)))
        return F.when(c.rlike("^[0-9]$"), F.substring(digits, place, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), other), "")


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, kind, surrogate) for distinct values; spellings of one value get spellings of one surrogate."""
    value, kind = F.col("value"), F.col("kind")
    code = F.when(value.startswith("+"), F.regexp_extract(_digits(value), f"^(?:{_COUNTRY})", 0)).otherwise("")
    title = F.regexp_extract(value, f"^{_TITLE}", 0)
    fixed = F.when(kind == "phone", code).when(kind == "name", title).otherwise("")
    rows = values.select("value").distinct().withColumn("kind", _kind(value)).withColumn("fixed", fixed)
    words = F.split(F.substring(value, F.length("fixed") + 2, F.length(value)), " ")
    rest = F.substring(_digits(value), F.length("fixed") + 1, F.length(value))
    parts = F.when(kind == "name", words).when(kind.isin("card", "phone"), F.array(rest)).otherwise(F.array(value))
    rows = stored(rows.withColumn("parts", parts), "personal-values")

    stays = lambda part: (F.col("kind") == "name") & part.rlike(f"^(?:{_BEFORE_NAME})$")
    cores = rows.select("value", "kind", F.explode(F.array_distinct(F.filter("parts", lambda part: ~stays(part)))).alias("core"))
    found = cores.join(_drawn(cores, key), ["core", "kind"]).groupBy("value").agg(F.map_from_entries(F.collect_list(F.struct("core", "surrogate"))).alias("new"))
    # An initial becomes another one; a particle stays.
    letter = lambda part: _pick("ABCDEFGHIJKLMNOPRSTVWZ", _number(F.sha2(F.concat(F.lit(key), part, F.lit(key)), 256), F.lit(0)))
    other = lambda part: F.when(part.endswith("."), F.concat(letter(part), F.lit("."))).otherwise(part)
    put = F.transform("parts", lambda part: F.when(stays(part), other(part)).otherwise(F.element_at("new", part)))
    surrogate = (
        F.when(kind == "name", F.concat_ws(" ", "fixed", F.array_join(put, " ")))
        .when(kind.isin("card", "phone"), _with_digits(value, F.concat("fixed", put[0])))
        .otherwise(put[0])
    )
    return rows.join(found, "value").select("value", "kind", surrogate.alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """All rows and columns, with surrogates in ``text_col`` and their number in ``n_replaced``.

    Null texts stay null and empty ones empty. Repeated rows and a value's every
    mention, in any document, get the same surrogate. A column ``n_replaced`` of
    ``docs`` is replaced. The texts are searched once; only those with a mention are
    shuffled.
    """
    found = F.regexp_extract_all(F.col(text_col), F.lit(f"({ANY})"), F.lit(1))
    docs = docs.drop("n_replaced")
    searched = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(found, F.array()).alias("found"))
    searched = stored(searched.withColumn("row", F.monotonically_increasing_id()), "searched")
    touched = F.size("found") > 0
    mentions = searched.where(touched).select("row", F.explode(F.array_distinct("found")).alias("value"))
    pairs = mentions.join(surrogates(mentions, key), "value")
    new = pairs.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("new"))
    parts = F.split(F.col("doc")[text_col], ANY, -1)
    put = F.concat(F.transform("found", lambda value: F.element_at("new", value)), F.array(F.lit("")))
    text = F.array_join(F.flatten(F.zip_with(parts, put, lambda part, value: F.array(part, value))), "")
    changed = searched.where(touched).join(new, "row").select(F.col("doc").withField(text_col, text).alias("doc"), "found")
    whole = changed.unionByName(searched.where(~touched).select("doc", "found"))
    return whole.select("doc.*", F.size("found").alias("n_replaced"))
