"""Personal data in texts replaced by keyed surrogates of the same type and format.

Every distinct entity of the corpus gets one surrogate, drawn by a keyed hash:
the same person, address or number is replaced alike everywhere, and nobody
without the key can tell what stood there. Draws that meet another entity's
surrogate, or something that really occurs, are repeated until all differ.
A name is found by its form of address. Each of its words has a surrogate of its
own and is replaced wherever the same text has it, with or without a title.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summcorpus.workspace import run_dir

#: Forms of address, by the gender they tell; "n" tells none.
TITLES = {
    "m": ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Don", "Господин"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Doña", "Госпожа"],
    "n": ["Dr", "Prof", "Professor", "Доктор", "Профессор"],
}
_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
_TITLED = rf"(?:(?:{_TITLE})\.? )+"
#: One word of a name, with hyphens and apostrophes, and an initial.
_NAME = r"\p{Lu}(?:\p{L}|['’-](?=\p{L}))++"
_INITIALS = r"(?:\p{Lu}\. )*+"
#: What counts as an entity. A number's groups may be apart; a secret is a long hexadecimal string.
PATTERNS = {
    # Starts only where a run of its characters does, and has as many parts as a domain may, so long runs take no time.
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]{1,63}\.){1,127}\p{L}{2,63}",
    "secret": r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,64}(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": r"(?<![\p{L}\p{N}])(?:(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]?\d{4}|\+\d(?:\)?[ ./-]?\(?\d){7,14})(?!\d)",
    "card": r"(?<![\p{L}\p{N}])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\p{L}\p{N}])",
    "national_id": r"(?<![\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{N}-])",
    "name": rf"(?<!\p{{L}}){_TITLED}{_INITIALS}{_NAME}(?: {_INITIALS}{_NAME}){{0,2}}",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
_NUMBERS = ("phone", "card", "national_id")

#: Syllables that surrogate names are made of, by script, and how they end for men (or if no gender is told) and women.
_SYLLABLES = {"latin": "ba de li mo ru sa te vi no ka le mi ro su ta fe".split(), "cyrillic": "ба де ли мо ру са те ви но ка ле ми ро су та фе".split()}
_ENDINGS = {"latin": ("n", "na"), "cyrillic": ("нов", "нова")}


def _gender(found: Column) -> Column:
    """m or f as the first title that tells it, else empty."""
    told = lambda gender: found.rlike(rf"^(?:(?:{'|'.join(TITLES['n'])})\.? )*(?:{'|'.join(TITLES[gender])})\.? ")
    return F.when(told("f"), "f").when(told("m"), "m").otherwise("")


def _name_words(found: Column) -> Column:
    """The words of a name without its titles; an initial counts as one."""
    return F.split(F.regexp_replace(found, f"^{_TITLED}", ""), " ")


def _entities(text: Column, pattern: Column) -> Column:
    """The entities of a text in order: found (as written), kind and value (equal for all spellings)."""

    def entity(found: Column) -> Column:
        # What has none of the forms is a name without a title, which only a text's own pattern finds.
        kind = F.coalesce(*(F.when(found.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()), F.lit("name"))
        value = F.when(kind.isin(*_NUMBERS), F.regexp_replace(found, r"\D", "")).otherwise(F.lower(found))
        return F.struct(found.alias("found"), kind.alias("kind"), value.alias("value"))

    return F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), entity)


def _parts(entity: Column) -> Column:
    """What of an entity has a surrogate of its own: kind, value, and of a name's words how they are written and the gender told."""
    part = lambda value, word, gender: F.struct(entity["kind"].alias("kind"), value.alias("value"), word.alias("word"), gender.alias("gender"))
    names = F.transform(_name_words(entity["found"]), lambda w: part(F.lower(w), w, _gender(entity["found"])))
    return F.when(entity["kind"] == "name", names).otherwise(F.array(part(entity["value"], F.lit(""), F.lit(""))))


def _with_bare_names(words: Column) -> Column:
    """The pattern of all entities and of a text's own names (words) where they stand without a title."""
    # A single initial says too little to be a name by itself.
    words = F.filter(words, lambda w: ~w.endswith("."))
    written = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(w, F.upper(w), F.initcap(w)))))
    one = F.concat(F.lit("(?:"), F.array_join(written, "|"), F.lit(r")(?!['’-]?\p{L})"))
    bare = F.concat(F.lit(_ANY + r"|(?<!\p{L})"), one, F.lit("(?: "), one, F.lit(")*+"))
    return F.when(F.size(words) > 0, bare).otherwise(F.lit(_ANY))


def _worth_a_look(text: Column) -> Column:
    """False only where a text can hold no entity; most texts stop here."""
    titled = F.lit(False)
    for title in _TITLE.split("|"):
        titled = titled | text.contains(f"{title} ") | text.contains(f"{title}. ")
    return F.coalesce(text.rlike("[@0-9]") | titled, F.lit(False))


def _draw(key: str) -> Column:
    """Surrogate of the row's kind and value at its attempt."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), "kind", "value", F.col("attempt").cast("string")), 256)
    nibble = lambda i: F.conv(F.substring(digest, i % 64 + 1, F.lit(1)), 16, 10).cast("int")
    byte = lambda i: F.conv(F.substring(digest, F.lit(2 * i + 1), F.lit(2)), 16, 10).cast("int")

    def scrambled(c: Column, i: Column) -> Column:
        return (
            F.when(c.rlike("[0-9]"), ((nibble(i) + nibble(i + 7)) % 10).cast("string"))
            .when(c.rlike(r"\p{IsCyrillic}"), F.substring(F.lit("абвгдежзиклмнопр"), nibble(i) + 1, F.lit(1)))
            .when(c.rlike(r"\p{L}"), F.substring(F.lit("abcdefghiklmnopr"), nibble(i) + 1, F.lit(1)))
            .otherwise(c)
        )

    every = F.array_join(F.transform(F.split("value", ""), scrambled), "")
    top = F.regexp_extract("value", r"\.\p{L}+$", 0)
    script = F.when(F.col("value").rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    # Every fourth repeated draw has a syllable more, so there are always names left.
    syllables = F.transform(F.sequence(F.lit(1), 2 + F.floor(F.col("attempt") / 4).cast("int")), lambda i: F.coalesce(
        *(F.when(script == s, F.get(F.array(*map(F.lit, parts)), nibble(i))) for s, parts in _SYLLABLES.items())))
    ending = F.coalesce(*(F.when(script == s, F.lit(man)) for s, (man, _) in _ENDINGS.items()))
    name = F.concat(F.array_join(syllables, ""), ending)
    hexadecimal = F.substring(digest, F.lit(1), F.length("value"))
    return (
        F.when(F.col("kind") == "email", F.concat(F.substring(every, F.lit(1), F.length(every) - F.length(top)), top))
        .when(F.col("kind") == "secret", hexadecimal)
        .when(F.col("kind") == "ip", F.concat_ws(".", 1 + byte(0) % 223, byte(1), byte(2), byte(3)))
        .when(F.col("kind") == "name", name)
        .otherwise(F.concat(F.substring("value", 1, 1), F.substring(every, 2, 1 << 20)))  # numbers keep their first digit
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One row (kind, value, surrogate) per distinct entity; no two of a kind share a surrogate.

    Nor is a surrogate anything that occurs itself. Of entities that draw the
    same, the least keeps it and the others draw again.
    """
    spark, path = entities.sparkSession, run_dir(entities.sparkSession, "surrogates")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    real = kept(entities.select("kind", "value").distinct(), "entities")
    drawn = real.withColumn("attempt", F.lit(0)).withColumn("surrogate", _draw(key))
    round_ = 0
    while True:
        drawn = kept(drawn, f"draw-{round_}")
        owners = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("_first"))
        # A woman's surrogate name has one letter more, so it must not occur either.
        same = F.array("value", F.when(F.col("kind") == "name", F.regexp_replace("value", "[aа]$", "")).otherwise(F.col("value")))
        taken = real.select("kind", F.explode(same).alias("surrogate")).distinct().withColumn("_real", F.lit(True))
        checked = drawn.join(owners, ["kind", "surrogate"]).join(taken, ["kind", "surrogate"], "left")
        # A settled entity has drawn less often, so newcomers never take its surrogate.
        again = F.col("_real").isNotNull() | (F.col("_first.value") != F.col("value"))
        checked = kept(checked.select("kind", "value", "surrogate", "attempt", again.alias("again")), f"check-{round_}")
        if checked.where("again").isEmpty():
            return checked.select("kind", "value", "surrogate")
        drawn = checked.withColumn("attempt", F.col("attempt") + F.col("again").cast("int"))
        drawn = drawn.withColumn("surrogate", F.when(F.col("again"), _draw(key)).otherwise(F.col("surrogate"))).drop("again")
        round_ += 1


def _as_written(entity: Column) -> Column:
    """An entity's surrogate from the row's _surrogates, in the case and with the separators of what was found."""
    found, kind = entity["found"], entity["kind"]
    surrogate = F.element_at("_surrogates", F.concat_ws("|", kind, entity["value"]))
    start = F.struct(F.lit(0).alias("n"), F.lit("").alias("out"))
    fill = lambda s, c: F.when(c.rlike("[0-9]"), F.struct((s["n"] + 1).alias("n"), F.concat(s["out"], F.substring(surrogate, s["n"] + 1, F.lit(1))).alias("out"))).otherwise(
        F.struct(s["n"].alias("n"), F.concat(s["out"], c).alias("out")))

    def name(word: Column) -> Column:
        new, told = F.element_at("_surrogates", F.concat(F.lit("name|"), F.lower(word))), _gender(found)
        # Without a title that tells it, the gender is what the text's other mentions tell.
        woman = (told == "f") | ((told == "") & F.array_contains("_women", F.lower(word)) & ~F.array_contains("_men", F.lower(word)))
        new = F.concat(new, F.when(woman, F.when(new.rlike(r"\p{IsCyrillic}"), "а").otherwise("a")).otherwise(""))
        return F.when(word == F.upper(word), F.upper(new)).otherwise(F.initcap(new))

    return (
        F.when(kind.isin(*_NUMBERS), F.aggregate(F.split(found, ""), start, fill, lambda s: s["out"]))
        .when(kind == "name", F.concat(F.regexp_extract(found, f"^{_TITLED}", 0), F.array_join(F.transform(_name_words(found), name), " ")))
        .when(found == F.upper(found), F.upper(surrogate))
        .otherwise(surrogate)
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """docs with every entity in text replaced, and n_replaced; one row per row.

    Texts without an entity, null ones too, come back as they were. Other
    columns are carried along; one named n_replaced is replaced.
    """
    docs = docs.drop("n_replaced")
    text = F.col("text")
    text_key = F.unhex(F.md5(text.cast("binary")))
    suspects = docs.where(_worth_a_look(text))
    found = suspects.select(text_key.alias("_key"), F.explode(F.array_distinct(F.flatten(F.transform(_entities(text, F.lit(_ANY)), _parts)))).alias("e"))
    found = found.select("_key", "e.*").distinct()
    surrogates = assign_surrogates(found, key)
    of_names = lambda column, when: F.collect_set(F.when((F.col("kind") == "name") & when, F.col(column)))
    per_text = found.join(surrogates, ["kind", "value"]).groupBy("_key").agg(
        F.map_from_entries(F.collect_set(F.struct(F.concat_ws("|", "kind", "value"), "surrogate"))).alias("_surrogates"),
        of_names("word", F.lit(True)).alias("_words"), of_names("value", F.col("gender") == "f").alias("_women"), of_names("value", F.col("gender") == "m").alias("_men"))

    here = suspects.withColumn("_text_key", text_key).join(per_text, F.col("_text_key") == F.col("_key"), "left")
    here = here.withColumn("_pattern", _with_bare_names(F.col("_words")))
    here = here.withColumn("_new", F.when(F.col("_key").isNotNull(), F.transform(_entities(text, F.col("_pattern")), _as_written)))
    between = F.split(text, F.col("_pattern"), -1)
    rebuilt = F.array_join(F.zip_with(between, "_new", lambda b, n: F.concat(b, F.coalesce(n, F.lit("")))), "")
    columns = [F.coalesce(rebuilt, text).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    replaced = here.select(*columns, F.coalesce(F.size("_new"), F.lit(0)).cast("long").alias("n_replaced"))
    return replaced.unionByName(docs.where(~_worth_a_look(text)).withColumn("n_replaced", F.lit(0).cast("long")))
