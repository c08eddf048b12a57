"""Replacing personal data by keyed surrogates of the same kind and format.

The same entity gets the same surrogate in every document, and different
entities get different ones: surrogates are drawn from a keyed hash, and an
entity whose surrogate is taken, or is itself an entity of the corpus, draws
again. Given and family names are entities of their own, so that "Frau Anna
Schmidt", "Frau Schmidt" and a later "Schmidt" stay one family.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laketide.llm.common import all_matches, stored, text_or_empty

#: Titles by the gender they state; a capitalised name after one is a person's.
TITLES = {"male": ("Mr", "Herr", "Señor", "Monsieur", "Господин"), "female": ("Mrs", "Ms", "Frau", "Señora", "Madame", "Госпожа")}
#: Given names by script and gender.
GIVEN_NAMES = {
    ("latin", "male"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leon", "Martin", "Oscar", "Paul", "Simon", "Thomas", "Victor"),
    ("latin", "female"): ("Alba", "Bella", "Clara", "Diana", "Elena", "Flora", "Greta", "Helena", "Irene", "Julia", "Laura", "Maria", "Nora", "Olivia", "Paula", "Sofia"),
    ("cyrillic", "male"): ("Алексей", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим", "Никита", "Олег", "Павел", "Роман", "Сергей", "Юрий"),
    ("cyrillic", "female"): ("Алиса", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Ирина", "Кира", "Лидия", "Мария", "Нина", "Ольга", "Полина", "Раиса", "София", "Юлия"),
}
#: Family names are built from such syllables.
SYLLABLES = {
    "latin": ("bar", "den", "fal", "gor", "hol", "kem", "lan", "mor", "nes", "pol", "ran", "sel", "tam", "vel", "win", "zor"),
    "cyrillic": ("бар", "ден", "фал", "гор", "хол", "кем", "лан", "мор", "нес", "пол", "ран", "сел", "там", "вел", "вин", "зор"),
}
#: Common given names, after which a capitalised name is a person's also without a title.
KNOWN_NAMES = {
    "male": ("Alexander", "Andreas", "Antonio", "Carlos", "Charles", "Christian", "Christopher", "Daniel", "David", "Francisco", "François",
             "Hans", "James", "Jean", "John", "José", "Juan", "Jürgen", "Klaus", "Luis", "Manuel", "Mark", "Michael", "Michel", "Miguel", "Paul",
             "Peter", "Philippe", "Pierre", "Robert", "Stefan", "Steven", "Thomas", "William", "Wolfgang"),
    "female": ("Ana", "Andrea", "Anna", "Anne", "Barbara", "Carmen", "Catherine", "Claudia", "Dolores", "Elizabeth", "Eva", "Françoise",
               "Isabel", "Isabelle", "Jennifer", "Jessica", "Karin", "Katharina", "Laura", "Linda", "Maria", "María", "Marie", "Mary", "Monika",
               "Nathalie", "Patricia", "Petra", "Sabine", "Sarah", "Susan", "Susanne", "Sylvie", "Ursula"),
}
_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
#: A part of a name, with apostrophes and hyphens but without a possessive s, and with words like "von" before it.
_NAME = r"(?:(?:von|van|der|den|de|del|la|du|di|da) ){0,2}(?=\p{Lu}['’]?\p{L})\p{Lu}\p{L}*+(?:['’-](?!s(?!\p{L}))\p{L}++){0,3}"
_KNOWN = "(?:" + "|".join(n for names in KNOWN_NAMES.values() for n in names) + ")"
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+)++",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\w)"
    # Other countries group digits differently: after a plus sign, any groups with eight digits or more.
    r"|(?<![\w+])\+(?=(?:[ ./()-]{0,2}\d){8})\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,5}(?:[ ./-]?\d{2,8}){1,5}(?!\w)"
    # Within a country: a leading zero, then groups with nine to twelve digits in all.
    r"|(?<![\w+.,/-])(?=\(?0)(?=(?:[ /()-]?\d){9,12}(?![ /-]?\d))\(?0\d{1,4}\)?[ /-]\d{3,8}(?:[ -]\d{2,4}){0,3}(?!\w)",
    "card": r"(?<![\w.-])\d{4}(?:[ -]?\d{4}){3}(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "person": rf"(?=\p{{Lu}})(?<!\w)(?:(?:{_TITLE})\.?|{_KNOWN}) {_NAME}(?: {_NAME}){{0,3}}",
}
_TITLED = rf"^(?:{_TITLE})\.? "
ENTITY = "(?U)" + "|".join(f"(?:{p})" for p in PATTERNS.values())


def kind_of(entity: Column) -> Column:
    kind = F.lit("person")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(entity.rlike(f"(?U)^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return kind


def surrogate(entity: Column, kind: Column, attempt: Column, key: str) -> Column:
    """A replacement of the same kind, gender, script and format, drawn from a keyed hash.

    Names and addresses grow with the attempts, so that there are always enough of them.
    """
    longer = F.floor(attempt / 2).cast("int")
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, F.lower(entity), attempt.cast("string")), 256)
    number = lambda i: F.conv(F.substr(digest, (F.pmod(i, F.lit(15)) * 4 + 1).cast("int"), F.lit(4)), 16, 10).cast("int")
    pick = lambda values, i: F.get(F.array(*map(F.lit, values)), F.pmod(number(i), F.lit(len(values))))

    def same_format(text: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: (
            F.when(c.rlike(r"^\d$"), F.pmod(number(i), F.lit(10)).cast("string"))
            .when(c.rlike(r"^[a-z]$"), F.char(97 + F.pmod(number(i), F.lit(26))))
            .when(c.rlike(r"^[A-Z]$"), F.char(65 + F.pmod(number(i), F.lit(26))))
            .when(c.rlike(r"^\p{L}$"), F.char(97 + F.pmod(number(i), F.lit(26)))).otherwise(c)
        )), "")

    country = F.regexp_extract(entity, r"^(\+\d{1,3}(?=[ .-])[ .-]?)?", 0)

    def by_script(values) -> Column:
        return F.when(entity.rlike(r"\p{IsCyrillic}"), values("cyrillic")).otherwise(values("latin"))

    several = lambda values, least: F.transform(F.sequence(F.lit(1), longer + least), lambda i: pick(values, i))
    family = by_script(lambda script: F.initcap(F.array_join(several(SYLLABLES[script], 4), "")))
    given = lambda gender: by_script(lambda script: F.array_join(several(GIVEN_NAMES[script, gender], 1), "-"))

    local = F.concat(F.substring_index(entity, "@", 1), F.repeat(F.lit("x"), longer))
    network = F.when(longer == 0, F.lit(10)).otherwise(F.pmod(number(F.lit(0)), F.lit(16)) + 240)  # private, then reserved
    return (
        F.when(kind == "email", F.concat(same_format(local), F.lit("@"), F.lit("mail"),
                                         F.pmod(number(F.lit(14)), F.lit(1000)).cast("string"), F.lit(".example.org")))
        .when(kind == "phone", F.concat(country, same_format(F.substr(entity, F.length(country) + 1))))
        .when(kind == "ip", F.concat_ws(".", network.cast("string"), *(F.pmod(number(F.lit(i)), F.lit(256)).cast("string") for i in (1, 2, 3))))
        .when(kind == "family", family).when(kind == "male", given("male")).when(kind == "female", given("female"))
        .otherwise(same_format(entity))
    )


def name_parts(entity: Column, kind: Column) -> Column:
    """What gets surrogates of its own: each name of a person (``kind`` family, male or female), or else the entity."""
    title = F.regexp_extract(entity, _TITLED, 0)
    names = all_matches(F.substr(entity, F.length(title) + 1), f"(?U){_NAME}")
    female = F.when(title != "", F.regexp_replace(title, r"\.? $", "").isin(*TITLES["female"])).otherwise(F.get(names, 0).isin(*KNOWN_NAMES["female"]))
    part = lambda name, kind: F.struct(name.alias("name"), kind.alias("kind"))
    persons = F.transform(names, lambda n, i: part(n, F.when(i == F.size(names) - 1, "family").when(female, "female").otherwise("male")))
    return F.when(kind == "person", persons).otherwise(F.array(part(entity, kind)))


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``name``, ``kind`` and a ``surrogate`` that nothing else has, for distinct rows of ``name`` and ``kind``.

    Names that differ only in letter case are one and share a surrogate.
    """
    entities = entities.select(F.lower("name").alias("lower"), "name", "kind")
    now = entities.groupBy("lower", "kind").agg(F.min("name").alias("name"), F.lit(0).alias("attempt"))
    names = stored(now.select("lower").distinct(), "real-names")
    while True:
        now = stored(now.withColumn("surrogate", surrogate(F.col("name"), F.col("kind"), F.col("attempt"), key)), "surrogates")
        order = Window.partitionBy(F.lower("surrogate")).orderBy("attempt", "lower", "kind")
        real = names.select(F.col("lower").alias("real"))
        again = now.select("lower", "kind", F.lower("surrogate").alias("real"), (F.row_number().over(order) > 1).alias("taken"))
        again = again.where("taken").select("lower", "kind").union(again.join(real, "real", "left_semi").select("lower", "kind")).distinct()
        again = stored(again.withColumn("clash", F.lit(1)), "surrogate-clashes")
        if again.isEmpty():
            return entities.join(now.select("lower", "kind", "surrogate"), ["lower", "kind"]).select("name", "kind", "surrogate")
        now = now.join(again, ["lower", "kind"], "left").select(
            "lower", "kind", "name", (F.col("attempt") + F.coalesce("clash", F.lit(0))).alias("attempt")
        )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Every document with its personal data replaced.

    Returns ``document`` (the row as it came), ``text`` with surrogates,
    ``n_entities`` and ``kinds`` (how many of each kind, by kind). Null texts
    stay null; texts without personal data are returned as they are. The names of
    a person are replaced wherever else the text has them, too; these places
    are not counted.
    """
    text = text_or_empty()
    documents = docs.select(F.struct(*docs.columns).alias("document"), text.alias("text"))
    # Only documents with personal data are stored and joined; all others pass through as they are.
    found = stored(
        documents.where(F.col("text").rlike(ENTITY))
        .select("document", F.unhex(F.sha2("text", 256)).alias("content"), all_matches(F.col("text"), ENTITY).alias("entities")), "personal-data",
    )
    listed = found.select("content", F.explode("entities").alias("entity")).distinct().withColumn("kind", kind_of(F.col("entity")))
    listed = listed.select("content", "entity", F.col("kind").alias("of"), F.posexplode(name_parts(F.col("entity"), F.col("kind"))).alias("i", "part"))
    listed = stored(listed.select("content", "entity", "of", "i", "part.*"), "name-parts")
    drawn = stored(draw_surrogates(listed.select("name", "kind").distinct(), key), "surrogate-names")
    part = F.struct("i", "surrogate", "name", "kind")
    whole = listed.join(drawn, ["name", "kind"]).groupBy("content", "entity", "of").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    title = F.when(F.col("of") == "person", F.regexp_extract("entity", _TITLED, 0)).otherwise("")
    entry = F.struct("entity", F.struct(
        F.concat(title, F.array_join("parts.surrogate", " ")).alias("surrogate"), F.col("of").alias("kind")
    ))
    replaced = stored(whole.groupBy("content").agg(
        F.map_from_entries(F.collect_list(entry)).alias("names"),
        F.array_distinct(F.flatten(F.collect_list(F.when(F.col("of") == "person", F.col("parts"))))).alias("persons"),
    ), "replacements")
    rows = found.join(replaced, "content")
    text, names = F.col("document.text").cast("string"), F.col("names")
    entities = F.col("entities")
    between = F.zip_with(F.split(text, ENTITY, -1), entities, lambda gap, e: F.concat(gap, F.coalesce(names[e]["surrogate"], F.lit(""))))
    # Later in the text, a person may be named without a title. No surrogate is a real name, so none is replaced again.
    again = F.aggregate("persons", F.array_join(between, ""), lambda text, p: F.regexp_replace(
        text, F.concat(F.lit(r"(?U)(?<![\w@.-])\Q"), p["name"], F.lit(r"\E(?![\w@])")), p["surrogate"]
    ))
    kinds = F.array_sort(F.transform(entities, lambda e: names[e]["kind"]))
    counts = F.transform(F.array_distinct(kinds), lambda k: F.concat_ws(":", k, F.size(F.filter(kinds, lambda x: x == k))))
    changed = rows.select(
        "document", again.alias("text"), F.size(entities).cast("bigint").alias("n_entities"),
        F.array_join(counts, ",").alias("kinds"),
    )
    clean = documents.where(~F.col("text").rlike(ENTITY)).select(
        "document", F.col("document.text").cast("string").alias("text"), F.lit(0).cast("bigint").alias("n_entities"), F.lit("").alias("kinds")
    )
    return clean.unionByName(changed)
