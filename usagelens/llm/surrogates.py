"""Personal data in texts replaced by keyed surrogates of the same kind and format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.common import read_corpus, stored

# Session setting that holds the secret key; the default is for trials only.
KEY_SETTING = "spark.usagelens.surrogateKey"
TRIAL_KEY = "trial key, not secret"

FEMALE_TITLES = "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа".split()
MALE_TITLES = "Mr Herr Monsieur Señor Sr Господин".split()
# Given names by gender and script; a name stands in for another of its own list.
GIVEN_NAMES = {
    ("female", "Latin"): "Anna Maria Laura Julia Sarah Emma Sophie Claire Elena Carmen Lucia Ingrid Helga Camille Alice Ruth".split(),
    ("male", "Latin"): "John Peter Thomas Michael David James Hans Klaus Pierre Jean Carlos Diego Pablo Martin Paul Robert".split(),
    ("female", "Cyrillic"): "Анна Мария Елена Ольга Ирина Наталья Татьяна Светлана".split(),
    ("male", "Cyrillic"): "Иван Пётр Сергей Дмитрий Алексей Андрей Михаил Николай".split(),
}
# Two-letter syllables, one after the other.
SYLLABLES = {
    "Latin": "".join(c + v for c in "bdfgklmnprstvwzjhcxy" for v in "aeiou"),
    "Cyrillic": "".join(c + v for c in "бвгдзклмнпрстфхжчшцй" for v in "аеиоу"),
}

# Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(rf"(?:{'|'.join(codes.split())})[0-9]{{2}}(?=(?:[A-Z ]*[0-9]){{6}})(?: ?[0-9A-Z]){{{n - 4}}}" for n, codes in IBAN_COUNTRIES.items())
HEX = "[0-9A-Fa-f]{1,4}"
# National phone numbers, written in groups: after a trunk 0, and North American ones.
NATIONAL = (
    r"(?<![0-9A-Za-z+]|[0-9][.-])(?:0[1-9](?:[ .-][0-9]{2}){4}"
    r"|\(?0[1-9][0-9]{1,3}\)?[ /-](?:[0-9]{3}[ -][0-9]{2,3}[ -][0-9]{2}|[0-9]{3,4}[ -]?[0-9]{3,4})"
    r"|(?:1[ .-])?[2-9][0-9]{2}(?:-[0-9]{3}-|\.[0-9]{3}\.| [2-9][0-9]{2}[ -])[0-9]{4})(?![0-9]|-[0-9])"
)

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NAME = r"\p{Lu}[\p{L}'’-]++"
PATTERNS = {
    # A domain has at most 127 labels; without that bound, longer runs would exhaust the matcher's stack.
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){0,126}\.[A-Za-z]{2,}+",
    "address": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "secret": r"(?<![0-9A-Za-z])(?=[0-9]*+[a-f])(?=[a-f]*+[0-9])[0-9a-f]{32,64}+(?![0-9A-Za-z])",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?(?:[0-9]{2,4}|[0-9](?=(?:[ .-]?[0-9]{2}){3}))(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9])"
             r"|(?<![0-9(])\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])|" + NATIONAL,
    "social": r"(?<![0-9A-Za-z]|[0-9]-)(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z]|-[0-9])",
    "iban": rf"(?<![0-9A-Za-z])(?:{IBAN})(?![0-9A-Za-z])",
    # A shortened address begins with a full group, unlike ranges such as 1::2 in program code.
    "ipv6": rf"(?<![0-9A-Za-z])(?:(?:{HEX}:){{7}}{HEX}|(?=[A-Fa-f:]*[0-9])[0-9A-Fa-f]{{4}}(?::{HEX}){{0,5}}::(?:{HEX}(?::{HEX}){{0,5}})?)(?![0-9A-Za-z]|:[0-9A-Fa-f])",
    "card": r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])",
    "person": rf"(?<!\p{{L}})(?:(?:{'|'.join(FEMALE_TITLES + MALE_TITLES)})\.? {NAME}(?: {NAME})?"
              rf"|(?:{'|'.join(n for names in GIVEN_NAMES.values() for n in names)}) {NAME})",
}
# Nearly all places of a text fail at the capital letter a person begins with.
PERSON = r"(?=[A-Z\u0400-\u042F])" + PATTERNS["person"]
ANY = "|".join([
    PATTERNS["email"], f"(?={HEX}:){PATTERNS['ipv6']}", f"(?=[A-Z]{{2}}[0-9]{{2}}){PATTERNS['iban']}",
    f"(?=[0-9+(])(?:{PATTERNS['address']}|{PATTERNS['social']}|{PATTERNS['phone']}|{PATTERNS['card']})", PERSON, PATTERNS["secret"],
])


def literals(values: list[str]) -> Column:
    """A constant array of words."""
    return F.split(F.lit(" ".join(values)), " ")


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then(value)`, with `value` written and computed once however often `then` uses it."""
    return F.transform(F.array(value), then)[0]


class Surrogates:
    """Column expressions that turn an entity into its surrogate under one key."""

    def __init__(self, key: str):
        self.key = key

    def number(self, below: int | Column, *parts: Column | str | int) -> Column:
        """A keyed number from 0 to below - 1 that depends on `parts`."""
        text = F.concat_ws("\x1f", *[p.cast("string") if isinstance(p, Column) else F.lit(str(p)) for p in (self.key, *parts)])
        return F.pmod(F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long"), below)

    def permuted(self, left: Column, right: Column, below_left: Column, below_right: Column, kind: str) -> Column:
        """A keyed permutation of number pairs: rounds add to one half a number that depends on the other."""
        halves = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(6)), halves,
            lambda h, turn: F.when(
                turn % 2 == 1,
                F.struct(F.pmod(h["l"] + self.number(below_left, kind, turn, h["r"]), below_left).alias("l"), h["r"].alias("r")),
            ).otherwise(F.struct(h["l"].alias("l"), F.pmod(h["r"] + self.number(below_right, kind, turn, h["l"]), below_right).alias("r"))),
        )

    def digits(self, number: Column, kind: str) -> Column:
        """Other digits of the same length; different numbers stay different."""
        whole = F.length(number)
        half = F.floor(whole / 2).cast("int")
        split = F.struct(F.substring(number, F.lit(1), half).alias("l"), F.substring(number, half + 1, whole).alias("r"))

        def permute(part: Column) -> Column:
            power = F.struct(*[F.pow(F.lit(10), F.length(part[h])).cast("long").alias(h) for h in "lr"])
            pair = let(power, lambda below: self.permuted(part["l"], part["r"], below["l"], below["r"], kind))
            return let(pair, lambda new: F.concat(*[F.lpad(new[h].cast("string"), F.length(part[h]), "0") for h in "lr"]))

        return let(split, permute)

    def word(self, syllables: int, table: Column, *parts: Column | str | int) -> Column:
        """Syllables of `table`, a text of two-letter syllables, drawn by `parts`."""
        draw = lambda i: F.substring(table, self.number(F.floor(F.length(table) / 2), i, *parts).cast("int") * 2 + 1, F.lit(2))
        return F.array_join(F.transform(F.sequence(F.lit(1), F.lit(syllables)), draw), "")

    def email(self, x: Column, attempt: int) -> Column:
        """A made-up mailbox with as many digits as the real one; a domain keeps one stand-in under example."""
        domain = F.lower(F.substring_index(x, "@", -1))
        count = F.length(F.regexp_replace(F.substring_index(x, "@", 1), "[^0-9]", ""))
        number = F.lpad(self.number(10**9, "mailbox number", F.lower(x), attempt).cast("string"), 9, "0")
        return F.concat(
            self.word(6, F.lit(SYLLABLES["Latin"]), "mailbox", F.lower(x), attempt), F.when(count > 0, F.concat(F.lit("."), F.rpad(number, count, "0"))).otherwise(""),
            F.lit("@"), self.word(4, F.lit(SYLLABLES["Latin"]), "domain", domain), F.lit(".example."), F.substring_index(domain, ".", -1),
        )

    def address(self, x: Column, attempt: int) -> Column:
        part = [F.split_part(x, F.lit("."), F.lit(i)).cast("long") for i in range(1, 5)]
        pair = self.permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536), F.lit(65536), "address")
        return let(pair, lambda p: F.concat_ws(".", *[n.cast("string") for h in "lr" for n in (F.shiftright(p[h], 8), p[h] % 256)]))

    def secret(self, x: Column, attempt: int) -> Column:
        return F.substring(F.sha2(F.concat_ws("\x1f", F.lit(self.key), F.lit("secret"), x), 256), F.lit(1), F.length(x))

    def phone(self, x: Column, attempt: int) -> Column:
        """Other digits in the same places after the country code, or after what marks a national number."""
        code = F.regexp_extract(x, r"^\+[0-9]{1,3}(?=[ .(-])|^\+|^\(?0[1-9]|^(?:1[ .-])?[2-9]", 0)
        rest = F.substring(x, F.length(code) + 1, F.length(x))
        return F.concat(code, let(rest, lambda r: refilled(r, self.digits(F.regexp_replace(r, "[^0-9]", ""), "phone"))))

    def card(self, x: Column, attempt: int) -> Column:
        """Another number of the same network and format; its check digit is right where the real one's is."""
        def other(number: Column) -> Column:
            inner = F.substring(number, F.lit(2), F.length(number) - 2)
            body = F.concat(F.substring(number, 1, 1), self.digits(inner, "card"))
            off = F.substring(number, -1, 1).cast("int") + luhn_sum(F.substring(number, F.lit(1), F.length(number) - 1))
            return let(body, lambda b: F.concat(b, F.pmod(off - luhn_sum(b), F.lit(10)).cast("string")))

        return refilled(x, let(F.regexp_replace(x, "[^0-9]", ""), other))

    def social(self, x: Column, attempt: int) -> Column:
        """Another social security number that could have been issued: no part is zero, no area is 666 or above 899."""
        area, group, serial = (F.split_part(x, F.lit("-"), F.lit(i)).cast("long") for i in (1, 2, 3))
        pair = self.permuted(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999), "social")
        return let(pair, lambda p: F.format_string(
            "%03d-%02d-%04d", p["l"] + F.when(p["l"] >= 665, 2).otherwise(1), F.floor(p["r"] / 9999) + 1, p["r"] % 9999 + 1
        ))

    def iban(self, x: Column, attempt: int) -> Column:
        """Another account of the same country and format; its check digits are right where the real one's are."""
        def other(plain: Column) -> Column:
            account = F.substring(plain, F.lit(5), F.length(plain))
            numbers = F.regexp_replace(account, "[^0-9]", "")
            shift = self.number(25, "iban letters", numbers).cast("int") + 2
            letters = F.call_function("translate", account, F.lit(LETTERS), F.substring(F.lit(LETTERS * 2), shift, F.lit(26)))
            country = F.substring(plain, 1, 2)
            rest = remainder(F.concat(account, F.substring(plain, 1, 4)))
            body = refilled(letters, self.digits(numbers, f"iban {attempt}"))
            return let(body, lambda b: F.concat(
                country, F.lpad((F.pmod(rest - remainder(F.concat(b, country, F.lit("00"))) - 2, F.lit(97)) + 2).cast("string"), 2, "0"), b
            ))

        return refilled(x, let(F.regexp_replace(x, " ", ""), other), "[0-9A-Z]")

    def ipv6(self, x: Column, attempt: int) -> Column:
        """An address with groups of the same lengths: each in turn moves by a number that depends on the others."""
        def moved(groups: Column, turn: Column) -> Column:
            def move(group: Column, i: Column) -> Column:
                others = F.array_join(F.transform(groups, lambda g, j: F.when(i == j, "").otherwise(g)), ":")
                below = F.pow(F.lit(16), F.length(group)).cast("long")
                new = F.pmod(F.conv(group, 16, 10).cast("long") + self.number(below, "ipv6", turn, others), below)
                return F.when((group != "") & (turn % F.size(groups) == i), F.lpad(F.lower(F.hex(new)), F.length(group), "0")).otherwise(group)

            return F.transform(groups, move)

        return let(F.split(F.lower(x), ":"), lambda g: F.array_join(F.aggregate(F.sequence(F.lit(0), 2 * F.size(g) - 1), g, moved), ":"))

    def name(self, x: Column, attempt: int) -> Column:
        """Another name: listed given names within their list, further given names (marked f: or m:) and surnames from syllables."""
        cyrillic = x.rlike(r"\p{IsCyrillic}")
        bare = F.regexp_replace(x, "^[fm]:", "")

        table = F.when(cyrillic, SYLLABLES["Cyrillic"]).otherwise(SYLLABLES["Latin"])
        end = F.when(x.startswith("f:"), F.when(cyrillic, "на").otherwise("na")).when(x.startswith("m:"), F.when(cyrillic, "н").otherwise("n")).otherwise("")
        out = F.concat(F.initcap(self.word(5, table, "name", x, attempt)), end)
        for names in GIVEN_NAMES.values():
            shift = self.number(len(names) - 1, "given name", names[0]) + 1
            place = F.array_position(literals(names), bare)
            out = F.when(place > 0, literals(names)[F.pmod(place - 1 + shift, F.lit(len(names))).cast("int")]).otherwise(out)
        return out

    def of_atom(self, x: Column, attempt: int = 0) -> Column:
        """The surrogate of one atom: an entity, or one name of a person."""
        return (
            F.when(x.contains("@"), self.email(x, attempt)).when(x.rlike(rf"^(?:{PATTERNS['address']})$"), self.address(x, attempt))
            .when(x.rlike("^[0-9a-f]*:[0-9a-f:]*$"), self.ipv6(x, attempt)).when(x.rlike("^[A-Z]{2}[0-9]{2}"), self.iban(x, attempt))
            .when(x.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), self.social(x, attempt))
            .when(x.rlike(rf"^[+(]|^(?:{NATIONAL})$"), self.phone(x, attempt)).when(x.rlike("^[0-9 -]+$"), self.card(x, attempt))
            .when(x.rlike("^[0-9a-f]{32,}$"), self.secret(x, attempt)).otherwise(self.name(x, attempt))
        )


def refilled(text: Column, digits: Column, places: str = "[0-9]") -> Column:
    """`text` with its digits, or what `places` matches, replaced in turn by `digits`."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(
        F.split(text, ""), start,
        lambda done, c: F.when(
            c.rlike(places), F.struct(F.concat(done["text"], F.substring(digits, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next"))
        ).otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next"))),
        lambda done: done["text"],
    )


def luhn_sum(body: Column) -> Column:
    """Luhn sum of the digits before a check digit: from the right, every other digit counts double."""
    doubled = F.transform(F.split(F.reverse(body), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2).otherwise(c.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, n: total + F.when(n > 9, n - 9).otherwise(n))


def remainder(account: Column) -> Column:
    """Remainder by 97 of an account number whose letters count from A = 10."""
    return F.aggregate(
        F.split(account, ""), F.lit(0),
        lambda r, c: F.when(c.rlike("[A-Z]"), (r * 100 + F.ascii(c) - 55) % 97).when(c != "", (r * 10 + c.cast("int")) % 97).otherwise(r),
    )


def is_person(entity: Column) -> Column:
    return entity.rlike(r"^\p{L}+\.? \p{Lu}")


def atoms(entity: Column) -> Column:
    """What of an entity gets a surrogate of its own: the entity, or for a person each name.

    Case does not tell mailboxes or IPv6 addresses apart.  Anna Berg and Mrs Berg
    keep a common surname.  A given name that no list
    holds is marked with the gender of the title before it."""
    titles = FEMALE_TITLES + MALE_TITLES
    words = F.split(entity, " ")
    title = F.regexp_replace(words[0], r"\.$", "")
    titled = title.isin(titles)
    names = F.when(titled, F.slice(words, 2, 2)).otherwise(words)
    gender = F.when(title.isin(FEMALE_TITLES), "f:").otherwise("m:")
    listed = names[0].isin([n for group in GIVEN_NAMES.values() for n in group])
    marked = F.when((F.size(names) == 2) & ~listed, F.array(F.concat(gender, names[0]), F.get(names, F.lit(1)))).otherwise(names)
    any_case = entity.rlike("@|^[0-9A-Fa-f]+:")
    return F.when(is_person(entity), marked).when(any_case, F.array(F.lower(entity))).otherwise(F.array(entity))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Texts with surrogates for personal data, one output row per input row.

    `docs` has doc_id and text; other columns are ignored.  Detected are mail
    addresses, IPv4 and IPv6 addresses, phone numbers (national ones if written
    in groups), card numbers, social security numbers, IBANs, hexadecimal secrets
    and people with a title or a common given name.  A surrogate depends on `key`
    and the entity alone, so an entity has the same one in every text.  It
    keeps kind and format: digit counts and separators, country codes, card
    networks and check digits, the gender and script of names.

    Different entities get different surrogates.  Numbers are permuted, which
    cannot collide; names and mailboxes come from hashes, so all distinct ones
    are checked against each other and those that collide are drawn again, into
    a written table that is joined to the texts.

    Returns doc_id, text (a null text stays null) and n_replaced."""
    make = Surrogates(key)
    text = F.col("text")
    worth_a_look = text.contains("@") | text.rlike("[0-9]") | text.rlike(PERSON)
    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn(
        "found", F.when(worth_a_look, F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    )
    distinct = stored(
        found.where(F.size("found") > 0).select(F.explode("found").alias("entity")).distinct()
        .select(F.explode(atoms(F.col("entity"))).alias("atom")).distinct()
        .withColumn("surrogate", make.of_atom(F.col("atom"))),
        "surrogates",
    )
    changed: DataFrame | None = None
    current, attempt = distinct, 0
    while True:
        attempt += 1
        first = current.groupBy("surrogate").agg(F.min("atom").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        losers = current.join(first, "surrogate").where("atom != first").select("atom")
        again = stored(losers.withColumn("surrogate", make.of_atom(F.col("atom"), attempt)), "surrogates-again")
        if again.isEmpty():
            break
        changed = again if changed is None else stored(changed.join(again, "atom", "left_anti").unionByName(again), "surrogates-changed")
        current = distinct.join(changed, "atom", "left_anti").unionByName(changed)

    if changed is not None:
        # Texts meet their redrawn surrogates by the list of their entities; those without any are spread by their hash.
        some = F.coalesce(F.size("found") > 0, F.lit(False))
        lists = found.where(some).select(F.col("found").alias("entities")).distinct()
        each = lists.select("entities", F.explode("entities").alias("entity")).select("entities", F.explode(atoms(F.col("entity"))).alias("atom")).distinct()
        redrawn = each.join(changed, "atom").groupBy("entities").agg(F.map_from_entries(F.collect_list(F.struct("atom", "surrogate"))).alias("redrawn"))
        keyed = found.withColumn("entities", F.when(some, F.col("found")).otherwise(F.array(F.xxhash64("text").cast("string"))))
        found = keyed.join(redrawn, "entities", "left")

    def surrogate(atom: Column) -> Column:
        new = make.of_atom(atom)
        return new if changed is None else F.coalesce(F.try_element_at(F.col("redrawn"), atom), new)

    def whole(entity: Column) -> Column:
        title = F.regexp_extract(entity, rf"^(?:{'|'.join(FEMALE_TITLES + MALE_TITLES)})\.? ", 0)
        return F.concat(title, F.array_join(F.transform(atoms(entity), surrogate), " "))

    between = F.split("text", ANY, -1)
    parts = F.zip_with(between, F.transform("found", whole), lambda kept, new: F.concat(kept, F.coalesce(new, F.lit(""))))
    return found.select(
        "doc_id", F.when(F.size("found") > 0, F.array_join(parts, "")).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.greatest(F.size("found"), F.lit(0)), F.lit(0)).alias("n_replaced"),
    )


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(read_corpus(spark, root, "documents"), spark.conf.get(KEY_SETTING, TRIAL_KEY))
