"""Small test corpora. All text is synthetic."""

import random
import re
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from scanledger.llm.tables import SCHEMAS
from scanledger.specs import load_spec_sql
from tests.support.tables import arrow_schema, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "12345 ... !!!",
    "ÄÖÜ straße İstanbul ǅ e\u0301 \u0301",
    "日本語のテキスト 😀😀 مرحبا Привет",
    "nul\0byte\x1cseparator\u00a0no-break \u2003em\u2028line \u3000 wide",
    "It's  we'll\n\n  THEY'RE \r\n<|endoftext|>  ",
]


def prose(seed, n_words, common=("the", "of", "and", "a")):
    """Generate random text in which about one word in four comes from `common`."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu pä ré si to vu wen dar gil hos jun".split()
    return " ".join(
        (
            rng.choice(common)
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    )


def edited(text, seed, n_edits):
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(tokens)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, clashing=()):
    """Build a multi-partition DataFrame of `texts` with ids starting at 0.

    Each name in `clashing` adds a null column, for testing column name collisions.
    """
    ddl = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in clashing)]
    )
    rows = [
        (doc_id, text, *[None] * len(clashing)) for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, ddl, rows).repartition(3)


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: row[0])


def write_corpus(data_dir, **tables):
    """Write every table of a corpus. Omitted columns are null and omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), arrow_schema(ddl))
        pq.write_table(table, Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def run_corpus_sql(data_dir, name):
    """Run a report's reference SQL in DuckDB and return the rows."""
    with duckdb.connect() as conn:
        conn.sql(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        return conn.sql(load_spec_sql(name)).fetchall()


def brute_force_jaccard_components(sets, threshold_percent=75):
    """Label each set with the smallest index in its connected component, comparing all pairs.

    Two sets are linked if their Jaccard similarity is at least `threshold_percent`.
    """
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def make_near_duplicates():
    """Generate groups of texts near the similarity threshold.

    Includes a chain, a hub-and-spoke cluster, near misses and texts that share a passage.
    """
    chain = [prose(1, 300)]
    for step in range(12):
        chain.append(edited(chain[-1], step, 6))
    hub, passage = prose(2, 200), prose(3, 120)
    return [
        *chain,
        *(edited(hub, seed, 1 + seed % 9) for seed in range(70)),
        *[hub] * 5,
        *(f"{passage} {prose(100 + n, n)}" for n in range(0, 60, 2)),
        *(prose(200 + n, 50) for n in range(20)),
    ]
