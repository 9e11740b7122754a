"""Replacing personal data by surrogates.

Finds e-mail addresses, network addresses, card and phone numbers, secret tokens and names
after a form of address, and gives each a keyed surrogate of its own type. The same entity
gets the same surrogate in every document, however it is written, and different entities get
different ones: where two draw the same surrogate, or one that occurs in the corpus itself,
all but one draw again. A surrogate keeps the mention's punctuation, length and case, and
names keep gender and script.

Once a form of address has told a name, the full name and the surname are replaced throughout
the document. A surname's surrogate depends on the surname alone, so all mentions of a person agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.common import fingerprint, stored

_END = r"(?![\p{L}\p{N}])"
# Forms of address, by the gender of the person.
MALE = ("Mr", "Mister", "Herr", "Herrn", "Monsieur", "Señor", "Signor", "господин", "Господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mademoiselle", "Señora", "Señorita", "Signora", "госпожа", "Госпожа")

TITLE = rf"(?:{'|'.join(MALE + FEMALE)})\.? "
# A part of a name, without a possessive ending.
_NAME = r"\p{Lu}(?:\p{L}+(?:['-]\p{L}{2,})*|(?:['-]\p{L}{2,})+)"
PATTERNS = {
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "address": r"(?<!\.)(?:\d{1,3}\.){3}\d{1,3}(?![\p{L}\p{N}]|\.\d)",
    "secret": r"(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)" + _END,
    "card": r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}" + _END,
    # In groups, in pairs, or with a country code and without separators.
    "phone": r"(?:(?:\+?\d{1,3}[ .-]?)?\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]\d{3,4}|(?:\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d|0\d)(?:[ .-]\d{2}){4}|\+\d{8,15})" + _END,
    "name": rf"{TITLE}{_NAME}(?: {_NAME})?",
}
# Entities start where no letter or digit precedes; testing that first leaves most places of a text at once.
_START = r"(?<![\p{L}\p{N}])(?:"
ENTITY = _START + "|".join(PATTERNS.values())

# Invented people's names: given names by gender, and family names, in each script.
GIVEN = {
    ("latin", "m"): ("Adam", "Bruno", "Cesar", "Dario", "Emil", "Felix", "Gustav", "Hugo"),
    ("latin", "f"): ("Alba", "Berta", "Clara", "Doris", "Elena", "Flora", "Greta", "Hanna"),
    ("cyrillic", "m"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Захар", "Игорь"),
    ("cyrillic", "f"): ("Анна", "Белла", "Вера", "Галина", "Дарья", "Ева", "Зоя", "Ирина"),
}
FAMILY = {"latin": ("Ba", "Co", "De", "Fu", "Gi", "Ha", "Jo", "Ke", "La", "Mo", "Ne", "Pi", "Ro", "Sa", "Tu", "Vi"),
          "cyrillic": ("Ба", "Во", "Ге", "Ду", "Жи", "За", "Ко", "Ле", "Ма", "Но", "Пе", "Ри", "Со", "Та", "Фу", "Ши")}


def _gender(title: Column) -> Column:
    return F.when(F.regexp_replace(title, r"\.? $", "").isin(*FEMALE), "f").otherwise("m")


def _people(text: Column) -> Column:
    """The names that follow a form of address in a text, each with its gender."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(f"{_START}{PATTERNS['name']})"), F.lit(0)), lambda found: F.struct(
        F.regexp_replace(found, f"^{TITLE}", "").alias("name"), _gender(F.regexp_extract(found, f"^{TITLE}", 0)).alias("gender"))))


def _entity_pattern(people: Column) -> Column:
    """A regular expression for all entities of a text, with the names and surnames of its people, the longest first."""
    names = F.transform(people, lambda p: p["name"])
    names = F.concat(names, F.transform(names, lambda n: F.substring_index(n, " ", -1)))
    names = F.array_distinct(F.concat(names, F.transform(names, F.upper)))
    ordered = F.transform(F.sort_array(F.transform(names, lambda n: F.struct(F.length(n).alias("length"), n.alias("name"))), asc=False), lambda n: n["name"])
    return F.when(F.size(people) > 0, F.concat(F.lit(f"{ENTITY}|(?:"), F.array_join(ordered, "|"), F.lit(f"){_END})"))).otherwise(f"{ENTITY})")


def _kind(mention: Column) -> Column:
    """The type of an entity, told from the form of a mention without its form of address."""
    return (
        F.when(mention.contains("@"), "email").when(mention.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), "address")
        .when(mention.rlike(r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"), "secret")
        .when(mention.rlike(r"^\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}$"), "card").when(mention.rlike(r"^\p{L}"), "name").otherwise("phone")
    )


def _canonical(kind: Column, mention: Column) -> Column:
    """The same text for all ways to write an entity."""
    return F.when(kind.isin("card", "phone"), F.regexp_replace(mention, r"\D", "")).otherwise(F.lower(mention))


def _pick(digest: Column, at: int | Column, choices: Column) -> Column:
    """One of the choices, by two bytes of the digest."""
    number = F.conv(F.substr(digest, F.lit(at) * 4 + 1, F.lit(4)), 16, 10).cast("int")
    return F.element_at(choices, (number % F.size(choices) + 1).cast("int"))


def _surrogate(secret: str) -> Column:
    """The surrogate of ``kind, entity, gender, attempt`` in canonical form."""
    entity, kind = F.col("entity"), F.col("kind")
    digest = F.sha2(F.concat_ws("|", F.lit(secret), kind, entity, F.col("gender"), F.col("attempt")), 256)
    long_digest = F.concat(digest, *[F.sha2(F.concat(digest, F.lit(str(k))), 256) for k in range(3)])

    def drawn(source: Column, alphabet: str, at: Column) -> Column:
        number = F.conv(F.substr(source, at * 3 % 250 + 1, F.lit(3)), 16, 10).cast("int")
        return F.substr(F.lit(alphabet), number % len(alphabet) + 1, F.lit(1))

    def like(text: Column) -> Column:
        """Each digit and letter by a drawn one; other characters stay."""
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike(r"\d"), drawn(long_digest, "0123456789", i))
                                        .when(c.rlike(r"\p{IsCyrillic}"), drawn(long_digest, "абвгдежзиклмнопрстуфхцчшэюя", i))
                                        .when(c.rlike(r"\p{L}"), drawn(long_digest, "abcdefghijklmnopqrstuvwxyz", i)).otherwise(c)), "")

    octet = lambda k: (F.conv(F.substring(digest, 2 * k + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string")
    script = F.when(entity.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    choices = lambda names: F.array(*map(F.lit, names))
    given = F.when(script == "cyrillic", F.when(F.col("gender") == "f", choices(GIVEN["cyrillic", "f"])).otherwise(choices(GIVEN["cyrillic", "m"])))
    given = given.otherwise(F.when(F.col("gender") == "f", choices(GIVEN["latin", "f"])).otherwise(choices(GIVEN["latin", "m"])))
    syllables = F.when(script == "cyrillic", choices(FAMILY["cyrillic"])).otherwise(choices(FAMILY["latin"]))
    # Each attempt adds a given name or a syllable, so there are always enough.
    given = F.array_join(F.transform(F.sequence(F.lit(0), F.col("attempt")), lambda k: _pick(long_digest, k, given)), "-")
    family = F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), F.col("attempt") + 5), lambda k: _pick(long_digest, k, syllables)), ""))
    phone = F.concat(F.substring(entity, 1, 1), F.substr(like(entity), F.lit(2)))
    # Short local parts and network addresses are few, so later attempts draw from more domains and networks.
    label = F.when(F.col("attempt") > 0, F.concat(F.substr(long_digest, F.lit(65), 2 * F.col("attempt")), F.lit("."))).otherwise("")
    network = F.when(F.col("attempt") > 0, (F.conv(F.substring(digest, 1, 1), 16, 10).cast("int") + 240).cast("string")).otherwise("10")
    return (
        F.when(kind == "email", F.concat(like(F.substring_index(entity, "@", 1)), F.lit("@"), label, _pick(digest, 9, choices(("example.com", "example.net", "example.org")))))
        .when(kind == "address", F.concat_ws(".", network, octet(1), octet(2), octet(3)))
        .when(kind == "secret", F.substr(F.repeat(long_digest, (F.length(entity) / 256 + 1).cast("int")), F.lit(1), F.length(entity)))
        .when(kind == "card", like(entity)).when(kind == "phone", phone)
        .when(kind == "given", given).otherwise(family)
    )


def _written_like(mention: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate with the mention's punctuation and case."""
    chars = F.split(mention, "")
    digits_to = lambda i: F.length(F.regexp_replace(F.substr(mention, F.lit(1), i + 1), r"\D", ""))
    numbers = F.array_join(F.transform(chars, lambda c, i: F.when(c.rlike(r"\d"), F.substr(surrogate, digits_to(i), F.lit(1))).otherwise(c)), "")
    upper = (mention == F.upper(mention)) & (mention != F.lower(mention))
    return F.when(kind.isin("card", "phone"), numbers).when(upper, F.upper(surrogate)).otherwise(surrogate)


def entity_surrogates(mentions: DataFrame, secret: str) -> DataFrame:
    """A surrogate for each distinct ``kind, entity, gender`` among the mentions, all different within a type.

    The entity of a given name is the full name, and given names differ among people of one surname.
    Entities whose surrogate another one has, or is itself an entity of the corpus, draw again
    until there are none; each attempt is keyed alike, so that runs over the same corpus agree.
    """
    entities = stored(mentions.select("kind", "entity", "gender").distinct().withColumn("attempt", F.lit(0)), "surrogates")
    while True:
        drawn = entities.withColumn("surrogate", _surrogate(secret)).withColumn(
            "drawn", F.lower(F.when(F.col("kind") == "given", F.concat("surrogate", F.lit(" "), F.substring_index("entity", " ", -1))).otherwise(F.col("surrogate"))))
        first = drawn.groupBy("kind", "drawn").agg(F.min(F.struct("attempt", "entity", "gender")).alias("first"), F.count("*").alias("n")).where(F.col("n") > 1)
        originals = entities.select("kind", F.col("entity").alias("drawn")).distinct().withColumn("original", F.lit(True))
        checked = stored(
            drawn.join(first, ["kind", "drawn"], "left").join(originals, ["kind", "drawn"], "left").select(
                "kind", "entity", "gender", "attempt", "surrogate",
                (F.col("original").isNotNull() | (F.col("first").isNotNull() & (F.col("first") != F.struct("attempt", "entity", "gender")))).alias("again")), "surrogates")
        if checked.where("again").isEmpty():
            return checked.select("kind", "entity", "gender", "surrogate")
        entities = checked.select("kind", "entity", "gender", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, secret: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text with its personal data replaced: the id, the text and ``replaced``, the number of mentions.

    ``secret`` keys the surrogates: without it nobody can compute which entity has which one.
    Null texts stay null; texts without personal data stay as they are.
    Repeated rows get equal results, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), fingerprint(id_col, text_col).alias("spread"))
    mention, kind, title, people = map(F.col, ("mention", "kind", "title", "people"))
    part = lambda kind, entity, gender, before, written: F.struct(
        kind.alias("kind"), entity.alias("entity"), gender.alias("gender"), before.alias("before"), written.alias("written"))
    nothing, surname = F.lit(""), F.substring_index(mention, " ", -1)
    known = F.get(F.filter(people, lambda p: F.lower(p["name"]) == F.lower(mention)), F.lit(0))["gender"]
    gender = F.when(title != "", _gender(title)).otherwise(F.coalesce(known, F.lit("m")))
    # A full name has two parts with a surrogate each.
    parts = F.when((kind == "name") & mention.contains(" "), F.array(
        part(F.lit("given"), F.lower(mention), gender, title, F.substring_index(mention, " ", 1)), part(F.lit("surname"), F.lower(surname), nothing, F.lit(" "), surname)))
    parts = parts.otherwise(F.array(part(F.when(kind == "name", "surname").otherwise(kind), _canonical(kind, mention), nothing, title, mention)))
    found = (
        rows.select("spread", "text", _people(F.col("text")).alias("people"))
        .select("spread", "people", F.posexplode(F.regexp_extract_all("text", _entity_pattern(people), F.lit(0))).alias("at", "found"))
        .select("spread", "people", "at", F.regexp_extract("found", f"^{TITLE}", 0).alias("title"), F.regexp_replace("found", f"^{TITLE}", "").alias("mention"))
        .withColumn("kind", F.when(title != "", "name").otherwise(_kind(mention)))
        .select("spread", "at", F.posexplode(parts).alias("part", "of")).select("spread", "at", "part", "of.*").distinct()
    )
    mentions = stored(found, "mentions")
    in_order = lambda place: F.transform(F.sort_array(F.collect_list(F.struct(place, "new"))), lambda m: m["new"])
    replaced = (
        mentions.join(entity_surrogates(mentions, secret), ["kind", "entity", "gender"])
        .select("spread", "at", "part", F.concat("before", _written_like(F.col("written"), F.col("kind"), F.col("surrogate"))).alias("new"))
        .groupBy("spread", "at").agg(F.array_join(in_order("part"), "").alias("new"))
        .groupBy("spread").agg(in_order("at").alias("new"))
    )
    parts = F.zip_with(F.split("text", _entity_pattern(_people(F.col("text")))), "new", lambda around, new: F.concat(around, F.coalesce(new, F.lit(""))))
    return rows.join(replaced, "spread", "left").select(
        F.col("id").alias(id_col), F.when(F.col("new").isNull(), F.col("text")).otherwise(F.array_join(parts, "")).alias(text_col),
        F.coalesce(F.size("new"), F.lit(0)).cast("long").alias("replaced"))
