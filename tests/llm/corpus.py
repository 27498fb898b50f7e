"""Small test corpora. All texts, names, numbers and credentials in these tests are synthetic."""

import random
import re

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
_SYLLABLES = "ka lo mi ne su ta ri po ve du fa gi".split()
# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row digest found spans Score predicted kept size count draw block origin weight epoch shard "
    "slot matches keeper lines dropped group stripe before n_words removed left proof node tree a.b"
).split()


def generate_text(seed, n_words):
    """Generate seeded random text whose words rarely repeat."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=4)) for _ in range(n_words))


def edited(text, seed, n_edits):
    """Return the text with ``n_edits`` words replaced by random ones."""
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = generate_text(f"{seed} {position}", 1)
    return " ".join(tokens)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def documents(spark, texts, ids=None, sources=None):
    """Build a DataFrame with one row per text, spread across several partitions."""
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    records = (
        dict(zip(("doc_id", "text", "source"), row)) for row in zip(ids, texts, sources)
    )
    return make_df(spark, DOCUMENTS_SCHEMA, records).repartition(3)


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}
