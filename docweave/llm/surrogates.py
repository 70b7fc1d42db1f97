"""Surrogates for personal data: keyed replacements of the same type and format.

Mail addresses, phone numbers, card and account numbers, network addresses and
names are replaced. A surrogate has the
length and punctuation of its entity: a digit stands for each digit and a letter
for each letter, a mail address keeps its top-level domain and a phone number the
first digit of its country code, and a network address has parts from 1 to 254.

A name is found after a form of address, and each of its words wherever else it
stands in the same text. Every word has a surrogate of its own, so the full name
and the family name alone still belong together. A first name gets one of the same
gender, which the form of address tells; all get one of the same script. Particles
such as "van" stay.

The same entity gets the same surrogate everywhere, whatever its capitals, and
different ones stay different: surrogates are drawn from a keyed hash for the
table of distinct entities, and an entity whose draw is taken by another one, or
is itself in the corpus, draws again. Where a format leaves no free value,
after `DRAWS` draws, a surrogate is longer than its entity.

Only rows with entities are joined with their surrogates. A null text stays
null, and a text without entities stays as it is.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import let, materialized

DRAWS = 12
# Draws of a first name from the lists below.
LISTED_DRAWS = 2

# Forms of address by gender.
MALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа")
# First names of surrogates, by gender and script.
FIRST_NAMES = {
    ("male", "latin"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Max Noah Oscar Paul".split(),
    ("female", "latin"): "Ada Bella Clara Diana Emma Flora Greta Hanna Ida Julia Klara Lena Mia Nora Olga Paula".split(),
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег".split(),
    ("female", "cyrillic"): "Анна Вера Галина Дарья Елена Жанна Ирина Ксения Лидия Мария Нина Ольга".split(),
    ("male", "greek"): "Ανδρέας Βασίλης Γιώργος Δημήτρης Ηλίας Κώστας Λευτέρης Μανώλης Νίκος Πέτρος Σταύρος Χρήστος".split(),
    ("female", "greek"): "Άννα Βασιλική Γεωργία Δήμητρα Ελένη Ζωή Κατερίνα Λυδία Μαρία Νεφέλη Σοφία Χριστίνα".split(),
}

# Characters that tables and decorated text put between the groups of a number.
_GAP = r"[^\p{L}\p{N}\n]{0,6}"
TITLES = "|".join(MALE + FEMALE)
# Capitalized words that are no names, as in headings.
_ORDINARY = (
    "The And But Or If When Then He She It They We You His Her Their Our My This That These Those There What Who How "
    "Why Where In On At By For From With As Is Was Are Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
).replace(" ", "|")
# Without the ending of the genitive.
_NAME = (rf"(?!(?:{_ORDINARY}|{TITLES})(?!\p{{L}}))\p{{Lu}}(?:\p{{L}}++|(?=['’]\p{{L}}{{2}}))"
         r"(?:['’-](?!s(?!\p{L}))\p{L}++)*+")
_INITIAL = r"(?!I )\p{Lu}\.?"
_BEFORE = rf"(?:(?:{_INITIAL}|van|von|der|den|de|del|della|di|da|dos|du|la|le|ten|ter|zu|zur|bin|ibn|al|el) )*+"
_NUMBER = r"\d(?:[ -]?\d){11,18}"
PATTERNS = {
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "network": r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?![\p{L}\p{N}]|\.\d)",
    "phone": rf"(?<![\p{{L}}\p{{N}}])(?:\+\d{{1,3}}{_GAP})?\(\d{{2,4}}\){_GAP}\d{{3,4}}[ .-]?\d{{3,4}}(?!\p{{N}})"
             r"|(?<![\p{L}\p{N}])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\p{N})"
             r"|(?<![\p{L}\p{N}.-])(?:\d{3}[.-])?\d{3}[.-]\d{4}(?![\p{L}\p{N}]|[.-]\d)"
             # Grouped by spaces, or with a leading 0 or 1; neither a longer number nor a date.
             rf"|(?<![\p{{L}}\p{{N}}.-])(?!{_NUMBER}(?![\p{{L}}\p{{N}}]|[ -]\d))(?!\d\d[./-]\d\d[./-]\d{{4}}(?!\d))"
             r"(?:(?:1[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4}|0[1-9](?:[ ./-]?\d){7,9})(?![\p{L}\p{N}]|[.-]\d)",
    "number": rf"(?<![\p{{L}}\p{{N}}])(?:\d{{3}}-\d{{2}}-\d{{4}}|{_NUMBER})(?![\p{{L}}\p{{N}}])",
    # Country, check digits and account, in one word or in groups of four.
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)(?![\p{L}\p{N}])",
    # The form of address stays.
    "name": rf"(?<!\p{{L}})(?:{TITLES})\.? {_BEFORE}{_NAME}(?: {_BEFORE}{_NAME})*+",
}
# Most entities begin with one of a few characters; asked first, this passes most places quickly.
_FIRST = "".join(sorted({name[0] for name in MALE + FEMALE}))
_ANYWHERE = ("mail", "account")
ANY = "|".join(PATTERNS[k] for k in _ANYWHERE) + rf"|(?=[\d+({_FIRST}])(?:" + "|".join(
    f"(?:{p})" for k, p in PATTERNS.items() if k not in _ANYWHERE) + ")"
# What every text with an entity has.
SIGN = rf"[\d@]|(?=[{_FIRST}])(?:{TITLES})\.? "


_TITLE = rf"^(?:{TITLES})\.? "
# Letters that surrogates are made of, in turn, by script.
_LETTERS = {"latin": ("bdfgklmnprstvz", "aeiou"), "cyrillic": ("бвгдзклмнпрст", "аеиоу"), "greek": ("βγδζθκλμνπρστφχ", "αεηιο")}


def script_of(text: Column) -> Column:
    """The script in `_LETTERS` that a text has letters of; latin for all others."""
    return F.when(text.rlike(r"\p{IsCyrillic}"), "cyrillic").when(text.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")


def pattern_of(text: Column) -> Column:
    """`ANY`, and the words of the names that `text` has after a form of address."""
    named = F.array_join(F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0)), "\n")
    stems = F.regexp_replace(named, rf"(?m){_TITLE}", "")
    own = F.array_distinct(F.regexp_extract_all(stems, F.lit(rf"(?<!\p{{L}}){_NAME}"), F.lit(0)))
    either = lambda names: F.array_join(F.array_distinct(F.concat(names, F.transform(names, F.upper))), "|")
    mentions = let(let(own, either), lambda one: F.when(one != "", F.concat(
        F.lit(ANY + r"|(?<![\p{L}\p{N}])(?=\p{Lu})(?:"), one, F.lit(r")(?!\p{L})(?: (?:"), one, F.lit(r")(?!\p{L}))*+"))))
    return F.coalesce(F.when(text.rlike(rf"(?=[{_FIRST}])(?:{TITLES})\.? "), mentions), F.lit(ANY))


def kind_of(entity: Column) -> Column:
    """Type of a string that `pattern_of` matched; of a name after a form of address, its gender."""
    digits = F.length(F.regexp_replace(entity, r"\D", ""))
    return (
        F.when(F.contains(entity, F.lit("@")), "mail")
        .when(entity.rlike(rf"^(?:{'|'.join(FEMALE)})\.? "), "female")
        .when(entity.rlike(_TITLE), "male")
        .when(entity.rlike(r"^[A-Z]{2}\d"), "account")
        .when(entity.rlike(r"^\p{L}"), "name")
        .when(entity.rlike(r"^\d+(\.\d+){3}$"), "network")
        .when(entity.rlike(r"^[+(]") | (digits <= 11) & ~entity.rlike(r"^\d{3}-\d{2}-"), "phone")
        .otherwise("number")
    )


def pool_of(kind: Column) -> Column:
    """Kinds within which surrogates differ: all names are one."""
    return F.when(kind.isin("male", "female"), "name").otherwise(kind)


def words_of(entity: Column, kind: Column) -> Column:
    """The words of a name, the first with its form of address; other entities whole."""
    return F.when(pool_of(kind) == "name", F.split(entity, rf"(?<!^(?:{TITLES})\.?) ", -1)).otherwise(F.array(entity))


def common_form(entity: Column, kind: Column) -> Column:
    """What all spellings of an entity share: small letters and no form of address; of numbers, the digits.

    Null for initials and particles of names.
    """
    stem = F.regexp_replace(entity, _TITLE, "")
    return (
        F.when(pool_of(kind) == "name", F.when(stem.rlike(r"^\p{Lu}['’]?\p{L}"), F.lower(stem)))
        .when(kind == "account", F.regexp_replace(entity, " ", ""))
        .when(kind.isin("mail", "network"), F.lower(entity))
        .otherwise(F.regexp_replace(entity, r"[^\d+]", ""))
    )


def draw(kind: Column, form: Column, attempt: int, key: str) -> Column:
    """The surrogate's common form, from a hash of the key, the entity and the attempt."""
    hashed = F.sha2(F.concat_ws("/", F.lit(key), kind, F.lit(str(attempt)), form), 512)
    extra = max(0, attempt - DRAWS + 1)
    longer = F.when(kind == "mail", F.concat(F.lit("a" * extra), form)).when(kind == "network", form).when(
        pool_of(kind) == "name", F.concat(form, F.lit("a" * extra))).otherwise(F.concat(form, F.lit("0" * extra)))

    def number(h: Column, i, below: int) -> Column:
        at = F.pmod(F.lit(i) * 5, F.lit(121)) + 1
        return F.pmod(F.conv(F.substring(h, at, F.lit(7)), 16, 10).cast("long"), F.lit(below)).cast("int")

    def characters(h: Column, text: Column) -> Column:
        def letter(i: Column, script: str) -> Column:
            first, second = (F.substring(F.lit(x), number(h, i, len(x)) + 1, F.lit(1)) for x in _LETTERS[script])
            return F.when(F.pmod(i, F.lit(2)) == 0, first).otherwise(second)

        def one(c: Column, i: Column) -> Column:
            return (
                F.when(c.rlike(r"\d"), number(h, i, 10).cast("string"))
                .when(c.rlike(r"\p{IsCyrillic}"), letter(i, "cyrillic"))
                .when(c.rlike(r"\p{IsGreek}"), letter(i, "greek"))
                .when(c.rlike(r"\p{L}"), letter(i, "latin"))
                .otherwise(c)
            )

        return F.array_join(F.transform(F.split(text, ""), one), "")

    def first_name(h: Column, text: Column) -> Column:
        """A listed name; where those are taken, letters with an ending of the gender."""
        chosen = F.lit(None)
        for (gender, script), names in FIRST_NAMES.items():
            fits = (kind == gender) & (script_of(text) == script)
            consonants, vowels = _LETTERS[script]
            endings = consonants if gender == "male" else vowels[0]
            ending = F.substring(F.lit(endings), number(h, 19, len(endings)) + 1, F.lit(1))
            name = F.lower(F.element_at(F.array(*map(F.lit, names)), number(h, 17, len(names)) + 1))
            spelled = F.concat(characters(h, F.substring(text, F.lit(1), F.length(text) - 1)), ending)
            chosen = F.when(fits, name if attempt < LISTED_DRAWS else spelled).otherwise(chosen)
        return chosen

    kept_end = F.regexp_extract(longer, r"(\.\p{L}+)$", 1)
    start = r"^(\+\d|[01](?=\d{8}))"
    kept_start = F.when(kind == "phone", F.regexp_extract(longer, start, 1)).otherwise("")
    return let(hashed, lambda h: (
        F.when(kind == "network", F.concat_ws(".", *((number(h, i, 254) + 1).cast("string") for i in range(4))))
        .when(kind == "mail", F.concat(characters(h, F.regexp_replace(longer, r"\.\p{L}+$", "")), kept_end))
        .when(kind.isin("male", "female"), first_name(h, longer))
        .when(kind == "name", characters(h, longer))
        .when(kind == "account", F.concat(F.substring(longer, 1, 2), F.upper(characters(h, F.substring(longer, 3, 99)))))
        .otherwise(F.concat(kept_start, characters(h, F.substring(longer, F.length(kept_start) + 1, F.length(longer)))))
    ))


def other_initial(initial: Column, key: str) -> Column:
    """Another letter of the same script for each capital letter."""
    turned = []
    for letters in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"):
        order = random.Random(f"{key}/{letters}").sample(letters, len(letters))
        turned += zip(order, order[1:] + order[:1])
    return F.translate(initial, *map("".join, zip(*turned)))


def written_like(entity: Column, kind: Column, surrogate: Column, key: str) -> Column:
    """The surrogate's common form with the capitals, punctuation and form of address of the entity."""
    stem = F.regexp_replace(entity, _TITLE, "")
    capitals = lambda x: (x == F.upper(x)) & (x != F.lower(x))
    signs = F.when(kind == "account", r"[^A-Z\d]").otherwise(r"\D")
    place = lambda i: F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), signs, F.lit("")))
    drawn = F.regexp_replace(surrogate, signs, F.lit(""))
    spelled = F.transform(F.split(entity, ""), lambda c, i: F.when(
        c.rlike(r"\d") | (kind == "account") & c.rlike("[A-Z]"), F.substring(drawn, place(i), F.lit(1))).otherwise(c))
    beyond = F.substring(drawn, F.length(F.regexp_replace(entity, signs, F.lit(""))) + 1, F.length(drawn))
    name = F.when(surrogate.isNull(), other_initial(stem, key)).when(capitals(stem), F.upper(surrogate)).otherwise(F.initcap(surrogate))
    return (
        F.when(kind == "mail", F.when(capitals(entity), F.upper(surrogate)).otherwise(surrogate))
        .when(pool_of(kind) == "name", F.concat(F.regexp_extract(entity, f"({_TITLE})", 1), name))
        .when(kind == "network", surrogate)
        .otherwise(F.concat(F.array_join(spelled, ""), beyond))
    )


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """`entities(kind, form)`, distinct, with a surrogate each; no two alike and none an entity itself."""
    waiting, taken, attempt, parts = entities, entities.select(pool_of(F.col("kind")).alias("pool"), F.col("form").alias("surrogate")), 0, []
    while True:
        drawn = materialized(waiting.withColumn("surrogate", draw(F.col("kind"), F.col("form"), attempt, key)))
        free = drawn.groupBy(pool_of(F.col("kind")).alias("pool"), "surrogate").agg(
            F.min(F.struct("form", "kind")).alias("first")).join(taken, ["pool", "surrogate"], "left_anti")
        won = materialized(free.select("pool", "first.kind", "first.form", "surrogate"))
        parts.append(won)
        if won.count() == drawn.count():
            break
        waiting = drawn.drop("surrogate").join(won, ["kind", "form"], "left_anti")
        taken, attempt = taken.unionByName(won.select("pool", "surrogate")), attempt + 1
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, text with surrogates, n_replaced."""
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    has_sign = F.coalesce(F.col("text").rlike(SIGN), F.lit(False))
    searched = texts.where(has_sign).withColumn("pattern", pattern_of(F.col("text"))).withColumn(
        "found", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))
    name_of_list = F.sha2(F.array_join("found", "\n"), 256)
    kind, last = F.col("kind"), F.col("at") == F.size("words") - 1
    lists = materialized(
        searched.select(name_of_list.alias("list"), "found").groupBy("list").agg(F.first("found").alias("found"))
        .select("list", F.posexplode("found").alias("place", "entity"))
        .withColumn("kind", kind_of(F.col("entity"))).withColumn("words", words_of(F.col("entity"), kind))
        .select("list", "place", "kind", "words", F.posexplode("words").alias("at", "word"))
        # The last word of a name is the family's.
        .select("list", "place", "at", "word", F.when(last & (pool_of(kind) == "name"), "name").otherwise(kind).alias("kind"))
        .withColumn("form", common_form(F.col("word"), kind)).withColumn("pool", pool_of(kind))
    )
    # A word that is a first name anywhere counts as one everywhere, of the gender it mostly has.
    gender = F.sum(F.when(kind == "female", 1).when(kind == "male", -1))
    entities = lists.where("form is not null").groupBy("pool", "form").agg(gender.alias("gender")).select(
        F.when(F.col("gender") >= 0, "female").when(F.col("gender") < 0, "male").otherwise(F.col("pool")).alias("kind"), "form")
    table = surrogate_table(materialized(entities), key).drop("kind")
    word = written_like(F.col("word"), kind, F.col("surrogate"), key)
    # No entity has a line break: one goes before each, a space between the words of a name.
    written = F.struct("place", "at", F.concat(F.when(F.col("at") == 0, "\n").otherwise(" "), word).alias("written"))
    # Written first, so that Spark can split the join below where many texts have the same entities.
    replaced = materialized(
        lists.join(table, ["pool", "form"], "left").groupBy(F.col("list").alias("same_list"))
        .agg(F.array_join(F.sort_array(F.collect_list(written))["written"], "").alias("written"))
        .select("same_list", F.split(F.substring("written", 2, 2**31 - 1), "\n", -1).alias("written"))
    )
    between = F.split("text", F.col("pattern"), -1)
    joined = F.array_join(
        F.transform(between, lambda piece, i: F.concat(piece, F.coalesce(F.get("written", i), F.lit("")))), ""
    )
    changed = (
        searched.withColumn("list", name_of_list).join(replaced, F.col("list") == F.col("same_list"), "left")
        .select("doc_id", F.when(F.size("found") > 0, joined).otherwise(F.col("text")).alias("text"),
                F.size("found").cast("long").alias("n_replaced"))
    )
    return texts.where(~has_sign).select("doc_id", "text", F.lit(0).cast("long").alias("n_replaced")).unionByName(changed)
