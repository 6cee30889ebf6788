"""Labelled examples of credentials and of strings that only look like them.

Every example is a short text around one value. The values are drawn at random in the formats that
issuers of keys use, or as people choose passwords; the look-alikes are checksums, identifiers, file
names, program text and placeholders. Labels come from how an example was made, never from its
features. Column functions make the rows, so the same number always gives the same examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = """
al an ar au ba be ber bo ca che con da de der di do el en er es fa fi for ga ge gen ha hei in ing ka ker la le li lo ma men
mi mo na ne no on or pa per po ra re ri ro sa sch se si so sta ste ta te ter ti ton tra un va ver vi wa wei za zu
""".split()
NAMES = """
token secret password api_key apikey client_secret access_token auth_token db_password aws_secret_access_key private-key
passwd API_KEY SECRET_KEY DB_PASSWORD accessToken clientSecret
""".split()

NAMED = ["{w} {n}={v} {w}", '{w} {n} = "{v}" {w}', "{w}\n{n}: {v}\n{w}", '{"id": 7, "{n}": "{v}"}', "export {n}={v}", "the {n} is {v} {w}",
         "https://{w}.org/{w}/{w}?{n}={v}", "Authorization: Bearer {v}", "for example {n}={v} {w}", "{w} {n}: '{v}', {w}"]
ALONE = ["{w} {w} {v} {w}", "{w} ({v}) {w}", "{w}: {v}\n{w}", "an example {v} {w}", '{w} = "{v}"', "{v}", "{w}/{w}.py: {v}"]
PROSE = ["{w} {w} {v} {w}", "{w} ({v}), {w}", "{v} {w} {w}", "the {n} {v} {w}", '{w} "{v}" {w}', "{w}={v}"]
HASHES = ["commit {v} {w}", "{w} sha256:{v}", "md5 {v}", "checksum = {v}", '"digest": "{v}"', "revision {v} of {w}", "{w} {v} {w}",
          '"hash": "{v}"', "https://{w}.org/{w}/{v}", "etag: {v}"]
PLACES = ["https://{w}.org/{v}", "see /{w}/{w}/{v}", "{w}/{w}/{v} {w}", "https://{w}.org/{w}?id={v}", '<img src="/{w}/{v}">']
UNSET = ["{n}={v}", "{n}: {v}", '{n} = "{v}"', "{n} = {v}\n{w}"]
LOGINS = ["postgres://{w}:{v}@{w}.org/{w}", "{w} https://{w}:{v}@{w}.org {w}", "mongodb://{w}:{v}@10.0.0.7:27017"]

PLACEHOLDERS = """
null none undefined required optional string xxxxxxxx xxxxxxxxxxxxxxxxxxxx ******** your-token-here your_api_key_here changeme
$TOKEN $API_KEY %PASSWORD% placeholder redacted process.env.API_KEY os.environ.get settings.SECRET_KEY config.auth.token
""".split()


class _Draw:
    """Random strings that depend on the row's ``id`` and on how many were drawn before."""

    def __init__(self) -> None:
        self.drawn = 0

    def _bytes(self) -> Column:
        self.drawn += 1
        return F.sha2(F.concat_ws("-", F.col("id").cast("string"), F.lit(str(self.drawn))), 512)

    def below(self, n: int) -> Column:
        self.drawn += 1
        return F.pmod(F.xxhash64("id", F.lit(self.drawn)), F.lit(n)).cast("int")

    def one(self, of: list[str]) -> Column:
        return F.get(F.array(*map(F.lit, of)), self.below(len(of)))

    def hex(self, n: int) -> Column:
        return F.left(self._bytes(), F.lit(n))

    def digits(self, n: int) -> Column:
        return F.translate(self.hex(n), "abcdef", "273951")

    def encoded(self, least: int, most: int | None = None) -> Column:
        return F.left(F.regexp_replace(F.base64(F.unhex(self._bytes())), r"\s", ""), F.lit(least) + self.below((most or least) - least + 1))

    def letters(self, least: int, most: int | None = None) -> Column:
        """Letters of both cases and digits."""
        return F.left(F.regexp_replace(F.base64(F.unhex(self._bytes())), r"[+/=\s]", ""), F.lit(least) + self.below((most or least) - least + 1))

    def word(self, syllables: int = 3) -> Column:
        return F.concat(*(self.one(SYLLABLES) for _ in range(syllables)))


def _kinds(draw: _Draw) -> list[tuple[int, Column, list[str]]]:
    """Label, value and surroundings of every kind of example."""
    d, join = draw, lambda *parts: F.concat(*(F.lit(p) if isinstance(p, str) else p for p in parts))
    uuid = join(d.hex(8), "-", d.hex(4), "-", d.hex(4), "-", d.hex(4), "-", d.hex(12))
    chosen = join(F.initcap(d.word(2)), d.digits(2), d.one(["!", "#", "", "$", "_", "?"]), d.one(["", "x", "Q7"]))
    return [
        (1, join("AKIA", F.upper(d.letters(16))), NAMED + ALONE * 2),
        (1, join(d.one(["ghp_", "gho_", "glpat-", "npm_", "hf_", "shpat_"]), d.letters(20, 36)), NAMED + ALONE * 2),
        (1, join(d.one(["sk_live_", "rk_live_", "sk-", "pk_test_", "SG."]), d.letters(24, 48)), NAMED + ALONE * 2),
        (1, join(d.one(["xoxb-", "xoxp-"]), d.digits(12), "-", d.digits(12), "-", d.letters(24)), NAMED + ALONE * 2),
        (1, join(d.one(["AIza", "ya29."]), d.letters(35)), NAMED + ALONE * 2),
        (1, join("eyJ", d.letters(17, 30), ".eyJ", d.letters(20, 60), ".", d.letters(43)), NAMED + ALONE),
        (1, d.encoded(40), NAMED + ["aws_secret_access_key = {v}", "Authorization: Basic {v}"]),
        (1, F.base64(join(d.word(), ":", chosen).cast("binary")), ["Authorization: Basic {v}", '-H "Authorization: Basic {v}" {w}']),
        (1, d.letters(20, 60), NAMED + ALONE),
        (1, d.hex(32), NAMED), (1, d.hex(40), NAMED), (1, F.upper(d.hex(40)), NAMED), (1, d.hex(64), NAMED), (1, uuid, NAMED[:6]),
        (1, chosen, UNSET + NAMED[:4]), (1, join(d.word(2), d.digits(3)), UNSET), (1, d.letters(8, 15), UNSET + NAMED[:4]),
        (1, chosen, LOGINS), (1, d.letters(8, 24), LOGINS), (1, d.word(), LOGINS),
        (0, d.hex(40), HASHES), (0, d.hex(64), HASHES), (0, d.hex(32), HASHES), (0, F.upper(d.hex(40)), HASHES), (0, uuid, HASHES + PLACES + PROSE[:3]),
        (0, d.encoded(60, 86), ["integrity sha512-{v}", "data:image/png;base64,{v}", "checksum {v}"]),
        (0, d.digits(16), PROSE + PLACES), (0, d.digits(20), PROSE), (0, d.word(7), PROSE), (0, d.word(9), PROSE), (0, F.upper(d.word(8)), PROSE),
        (0, F.initcap(d.word(8)), PROSE), (0, join(d.word(), "-", d.word(), "-", d.word(), "-", d.digits(2)), PROSE + PLACES),
        (0, join(d.word(), F.initcap(d.word()), F.initcap(d.word())), PROSE + UNSET + PLACES),
        (0, join(F.upper(d.word()), "_", F.upper(d.word()), "_", F.upper(d.word())), PROSE + UNSET),
        (0, join(d.word(), "/", d.word(), "/", d.word(), d.digits(1)), PROSE + PLACES + UNSET[:2]),
        (0, join(d.word(), "_", d.word(), "_", d.word()), PROSE + UNSET), (0, d.letters(20, 40), PLACES), (0, d.hex(24), PLACES),
        (0, d.one(PLACEHOLDERS), UNSET), (0, d.one(PLACEHOLDERS), UNSET), (0, d.word(), UNSET[:2]),
    ]


def labelled_texts(spark: SparkSession, rows: int) -> DataFrame:
    """(doc_id, text, planted, label, kind): texts that hold the value ``planted``, with label 1 for a credential."""
    draw = _Draw()
    kinds = _kinds(draw)
    kind = F.pmod("id", F.lit(len(kinds))).cast("int")
    around = F.get(F.array(*(draw.one(texts) for _, _, texts in kinds)), kind)
    drawn = spark.range(0, rows, 1, 4).select(
        "id", kind.alias("kind"), F.get(F.array(*(F.lit(float(label)) for label, _, _ in kinds)), kind).alias("label"),
        F.get(F.array(*(value for _, value, _ in kinds)), kind).alias("planted"), around.alias("around"),
        draw.one(NAMES).alias("name"), draw.word().alias("word"))
    text = F.replace(F.replace(F.replace("around", F.lit("{w}"), "word"), F.lit("{n}"), "name"), F.lit("{v}"), "planted")
    return drawn.select(F.col("id").alias("doc_id"), text.alias("text"), "planted", "label", "kind")
