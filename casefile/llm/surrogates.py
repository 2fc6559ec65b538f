"""Surrogates for personal data.

Every detected entity gets a replacement that depends on a secret key, the entity's type and its
canonical form alone, so one person's address reads the same wherever it occurs and however it is
written. Replacements keep type, format, letter case, script and the gender of a title. No two
entities share a replacement, and none is another real entity.

People are found by their titles. Each word of a name has a replacement of its own, which it gets
in the whole document, so "Mr John Smith", "Mr. Smith", "John Smith" and "Smith" stay one person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casefile.llm.rows import KEY, row_key, small, stored
from casefile.llm.tables import read
from casefile.llm.text import bind

# One pattern per type; earlier types win where two begin at the same character.
ENTITIES = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64}|(?:AKIA|ghp_|sk-)[0-9A-Za-z]{16,})"
              r"(?![0-9A-Za-z])",
    # Not after a word for a version.
    "ip": r"(?<![\d.])(?<![vV])(?<!(?i:version|release) )(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    # Public and local ranges, whole or shortened.
    "ipv6": r"(?<![\w:.])(?i:(?=[0-9a-f:]*::|(?:[0-9a-f]+:){7})(?:[23][0-9a-f]{3}|f[cde][0-9a-f]{2})"
            r"(?::[0-9a-f]{0,4}){2,7})(?![\w:])",
    "ssn": r"(?<![\w.-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    # International; area code in parentheses; 3-3-4 digits; or a leading 0, dates left out.
    "phone": r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)"
             r"|\((?=(?:\D{0,2}\d){9})(?:\d{3}|0\d{1,4})\) ?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)"
             r"|(?<![\w.,/+-])(?:1[ .-])?(?:\d{3}[ .-]\d{3}[.-]|[2-9]\d\d [2-9]\d\d )\d{4}(?!\d)"
             r"|(?<![\w.,/+-])(?=0(?:[ /.-]?\d){8})(?!\d\d[ /.-]\d\d[ /.-]\d{4})"
             r"0\d{1,4}[ /.-]\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)",
}
NUMBERS = ("card", "phone", "ssn")
NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)*"
PERSON = (r"(?<!\p{L})(?:Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Señora?|Monsieur|Madame|Господин|Госпожа)\.? "
          f"{NAME}(?: {NAME})?")
NOT_PERSON = "|".join(f"(?:{p})" for p in ENTITIES.values())
ANY_ENTITY = f"{NOT_PERSON}|{PERSON}"

# Invented names: syllables by script, then an ending that tells family names and, by gender, given
# names. Every further attempt adds a syllable, so there are always more names than people.
SYLLABLES = {"latin": "ba be bi bo da de di do fa fe ga go ha he ka ke ki ko la le li lo ma me mi mo "
                      "na ne no ra re ro".split(),
             "cyrillic": "ба бе бо ва ве ви га го да де ди до за зо ка ки ко ла ле ли ло ма ме ми мо "
                         "на не но ра ре ри ро".split()}
ENDINGS = {("family", "latin"): "ford berg mann well ley ton worth stein".split(),
           ("m", "latin"): "n r s l".split(), ("f", "latin"): "na ra sa lia".split(),
           ("family", "cyrillic"): "енко ский ович юк ян ко ец ев".split(),
           ("m", "cyrillic"): "н р с л".split(), ("f", "cyrillic"): "на ра са лия".split()}
NAME_KINDS = ("family", "f", "m")
FEMALE_TITLE = r"^(?:Mrs|Ms|Miss|Frau|Señora|Madame|Госпожа)"


def entity_type(mention: Column) -> Column:
    """The type whose pattern the whole mention has."""
    out = None
    for name, pattern in ENTITIES.items():
        holds = mention.rlike(f"^(?:{pattern})$")
        out = F.when(holds, name) if out is None else out.when(holds, name)
    return out


def canonical(kind: Column, mention: Column) -> Column:
    """One form for all spellings of an entity: digits of numbers, lower case otherwise."""
    return F.when(kind.isin(*NUMBERS), F.regexp_replace(mention, r"\D", "")).otherwise(
        F.lower(mention))


def names_of(people: Column) -> dict[str, Column]:
    """Lower-case words of the titled names ``people`` by kind: family names, and given names of
    women and men."""
    def given(female: bool) -> Column:
        named = F.filter(people, lambda p: (F.size(F.split(p, " ")) > 2)
                         & (p.rlike(FEMALE_TITLE) == F.lit(female)))
        return F.array_distinct(F.transform(named, lambda p: F.lower(F.split(p, " ")[1])))

    family = F.transform(people, lambda p: F.lower(F.substring_index(p, " ", -1)))
    return {"family": F.array_distinct(family), "f": given(True), "m": given(False)}


def mention_pattern(people: Column) -> Column:
    """Pattern of a document's entities, where each word of the names in ``people`` is one."""
    spelled = F.flatten(F.transform(people, lambda p: F.slice(F.split(p, " "), 2, 2)))
    # Descending order puts a double name before its first half.
    either = F.sort_array(F.array_distinct(F.concat(
        spelled, F.transform(spelled, lambda w: F.upper(w)))), asc=False)
    return F.when(F.size(people) == 0, NOT_PERSON).otherwise(F.concat(
        F.lit(NOT_PERSON + r"|(?<!\p{L})(?:"), F.array_join(either, "|"), F.lit(r")(?!\p{L})")))


def _digest(key: str, attempt: Column, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), attempt.cast("string"), *parts), 256)


def _pick(values: list[str], digest: Column, at: int) -> Column:
    number = F.conv(F.substring(digest, at, 8), 16, 10).cast("long")
    return F.element_at(F.array(*[F.lit(v) for v in values]), (number % len(values) + 1).cast("int"))


def invented_name(role: str, script: str, digest: Column, attempt: Column) -> Column:
    """A lower-case name of ``attempt`` + 3 syllables and an ending of ``role``."""
    syllables = F.array(*[F.lit(v) for v in SYLLABLES[script]])
    stem = F.transform(F.sequence(F.lit(0), attempt + 2), lambda i: F.element_at(syllables, (
        F.conv(F.substring(digest, 2 * i + 1, F.lit(2)), 16, 10).cast("int")
        % len(SYLLABLES[script]) + 1)))
    return F.concat(F.array_join(stem, ""), _pick(ENDINGS[role, script], digest, 57))


def substitute(form: Column, digest: Column) -> Column:
    """``form`` with every digit, and every letter a-z, replaced by a keyed one; all else stays.
    Digests of the place and its neighbours give the new characters."""
    def one(c: Column, i: Column) -> Column:
        number = F.abs(F.xxhash64(digest, i) % 1_000_003)
        return (F.when(c.rlike("[0-9]"), (number % 10).cast("string"))
                .when(c.rlike("[a-z]"), F.char(number % 26 + 97)).otherwise(c))

    return F.array_join(F.transform(F.split(form, ""), one), "")


def replacement(key: str, kind: Column, form: Column, attempt: Column) -> Column:
    """The canonical replacement of a canonical entity."""
    digest = _digest(key, attempt, kind, form)
    byte = [(F.conv(F.substring(digest, i, 4), 16, 10).cast("int") % 254 + 1).cast("string")
            for i in (1, 5, 9, 13)]
    # Private addresses first; should they run out, any.
    address = F.when(attempt < 5, F.concat(F.lit("10."), F.concat_ws(".", *byte[:3]))).otherwise(
        F.concat_ws(".", *byte))
    long_address = F.concat(F.lit("2001:db8:"), F.concat_ws(":", *[
        F.substring(digest, i, 4) for i in range(17, 41, 4)]))
    email = F.concat(substitute(F.substring_index(form, "@", 1), digest), F.lit("@"),
                     substitute(F.substring_index(F.substring_index(form, "@", -1), ".", 1),
                                F.sha2(digest, 256)), F.lit(".example"))
    hexadecimal = F.when(form.rlike("^[0-9a-f]+$"), F.substring(
        F.concat(digest, F.sha2(digest, 256)), F.lit(1), F.length(form))).otherwise(
        substitute(form, digest))
    name = F.lit(None).cast("string")
    for role, script in ENDINGS:
        written = form.rlike(r"\p{IsCyrillic}") == F.lit(script == "cyrillic")
        name = F.when((kind == role) & written,
                      invented_name(role, script, digest, attempt)).otherwise(name)
    return (F.when(kind == "ip", address).when(kind == "ipv6", long_address).when(kind == "email", email)
            .when(kind == "secret", hexadecimal).when(kind.isin(*NAME_KINDS), name)
            .otherwise(substitute(form, digest)))


def in_format(kind: Column, mention: Column, new: Column) -> Column:
    """The canonical replacement written as the mention is: digits fall into its punctuation, names
    are capitalised, and an upper-case mention stays upper-case."""
    filled = F.aggregate(F.split(mention, ""), F.struct(
        F.lit("").alias("text"), F.lit(1).alias("at")), lambda s, c: F.when(
        c.rlike("[0-9]"), F.struct(F.concat(s["text"], F.substring(new, s["at"], F.lit(1)))
                                   .alias("text"), (s["at"] + 1).alias("at"))).otherwise(
        F.struct(F.concat(s["text"], c).alias("text"), s["at"].alias("at"))), lambda s: s["text"])
    return F.when(kind.isin(*NUMBERS), filled).when(
        (mention == F.upper(mention)) & mention.rlike(r"\p{Lu}"), F.upper(new)).when(
        kind.isin(*NAME_KINDS), F.initcap(new)).otherwise(new)


def choose_surrogates(entities: DataFrame, key: str, max_attempts: int = 20) -> DataFrame:
    """(kind, form, surrogate) for distinct (kind, form), without collisions.

    A replacement that equals a real entity or that of another one is drawn again with the next
    attempt number, except for the first entity in order. Fails if ``max_attempts`` do not do.
    """
    real = entities.select("kind", F.col("form").alias("surrogate"), F.lit(True).alias("real"))
    drawn = entities.withColumn("attempt", F.lit(0))
    for _ in range(max_attempts):
        drawn = stored(drawn.select("kind", "form", "attempt", replacement(
            key, F.col("kind"), F.col("form"), F.col("attempt")).alias("surrogate")), "surrogates")
        order = Window.partitionBy("kind", "surrogate").orderBy("attempt", "form")
        checked = drawn.withColumn("nth", F.row_number().over(order)).join(
            real, ["kind", "surrogate"], "left")
        again = F.col("real").isNotNull() | (F.col("nth") > 1)
        checked = checked.select("kind", "form", (F.col("attempt") + again.cast("int")).alias(
            "attempt"), "surrogate", again.alias("again"))
        if not checked.filter("again").head(1):
            return drawn.select("kind", "form", "surrogate")
        drawn = checked
    raise ValueError("surrogates still collide; use a longer format or another key")


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with every entity replaced, and n_entities (mentions) of each document.

    Null texts stay null. Repeated rows get equal results; null ids are kept. Texts without an
    entity pass straight through; only the others are moved to meet their replacements.
    """
    docs = docs.select("doc_id", "text")
    text = F.col("text")
    holds = F.coalesce(text.rlike(ANY_ENTITY), F.lit(False))
    people = F.col("people")
    held = stored(
        docs.filter(holds).select("*", *row_key(docs, "doc_id"), F.regexp_extract_all(
            text, F.lit(f"({PERSON})"), F.lit(1)).alias("people"))
        .select("doc_id", "text", *KEY, mention_pattern(people).alias("pattern"),
                *[words.alias(kind) for kind, words in names_of(people).items()])
        .withColumn("found", F.regexp_extract_all(
            text, F.concat(F.lit("("), "pattern", F.lit(")")), F.lit(1))), "held")
    mention = F.col("mention")
    name_kind = F.coalesce(*[F.when(F.array_contains(kind, F.lower(mention)), kind)
                             for kind in NAME_KINDS])
    mentions = stored(
        held.select(*KEY, "found", *NAME_KINDS).distinct()
        .select(*KEY, *NAME_KINDS, F.posexplode("found").alias("at", "mention"))
        .select(*KEY, "at", "mention", F.coalesce(
            name_kind, entity_type(mention), F.lit("secret")).alias("kind"))
        .withColumn("form", canonical(F.col("kind"), mention)), "mentions")
    chosen = choose_surrogates(mentions.select("kind", "form").distinct(), key)
    new = mentions.join(chosen, ["kind", "form"]).groupBy(*KEY).agg(F.sort_array(F.collect_list(
        F.struct("at", in_format(F.col("kind"), mention, F.col("surrogate")).alias("new"),
                 F.col("kind").isin(*NAME_KINDS).alias("name")))).alias("new"))

    def rebuilt(between: Column) -> Column:
        """Text between entities and their replacements alternate, so nothing is replaced twice.
        Names with a space between them are one mention."""
        together = F.filter(F.transform("new", lambda x, i: x["name"] & F.coalesce(
            F.get("new", i - 1)["name"], F.lit(False)) & (F.get(between, i) == " ")), lambda x: x)
        return F.struct(
            F.array_join(F.zip_with(between, F.col("new.new"), lambda a, b: F.concat(
                a, F.coalesce(b, F.lit("")))), "").alias("text"),
            (F.size("new") - F.size(together)).cast("long").alias("n_entities"))

    replaced = held.join(new, KEY).select(
        "doc_id", bind(F.split(text, F.col("pattern")), rebuilt).alias("r")).select(
        "doc_id", "r.text", "r.n_entities")
    # The search is dearer than a join on the keys of what it found.
    keys = stored(held.select(*KEY).distinct(), "held-keys")
    clean = docs.select("*", *row_key(docs, "doc_id")).join(small(keys, keys.count()), KEY, "left_anti")
    return clean.select("doc_id", "text", F.lit(0).cast("long").alias("n_entities")).union(replaced)


def private_documents(spark: SparkSession, data_dir: str, key: str = "casefile") -> DataFrame:
    """Every document with surrogates in place of personal data. Pass a secret ``key`` for texts
    that leave the house."""
    return replace_entities(read(spark, data_dir, "documents"), key)
