"""Test data and helpers for the corpus operators. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "nu", "ri", "sa", "ko"],
    "bb": ["sch", "ün", "ge", "ber", "eit", "zö", "ach", "lo"],
    "cc": ["ро", "ли", "на", "ст", "ве", "ку", "мы", "до"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "one two three",
    "  leading and trailing  ",
    "ends with a blank ",
    "a  b   c\n\nd \n e\t\tf\r\n",
    "no  break  and　 wide\u0085 spaces  x",
    "it's we'll I'd 'quoted' don't... (x), y; 3.14 a.b@c.d!!",
    "a<|endoftext|>b <|endoftext|> c <s> d</s> <unk>",
    "▁ ▁a▁ b ▁▁ c",
    "İstanbul ÉCOLE ǅ ß ﬁ é",
    "漢字だけの文章。次の文！ 🙂 👩‍👩‍👧",
    "12345 !!! ---",
    "\x00 nul \x1f \x7f",
    "w" * 20_000,
]


def word(rng, language="aa"):
    return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))


def generate_sentence(rng, language="aa"):
    return (
        " ".join(word(rng, language) for _ in range(rng.randint(5, 14))).capitalize()
        + "."
    )


def generate_text(seed, sentences=12, language="aa"):
    rng = random.Random(seed)
    return "".join(
        generate_sentence(rng, language) + rng.choice("   \n") for _ in range(sentences)
    ).strip()


def junk(seed):
    """Generate deliberately low-quality text."""
    words = generate_text(seed).split()
    variants = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words[:9] for _ in range(12)),
    ]
    return variants[seed % 3]


LONG_TEXT = generate_text(0, sentences=80_000)


def frame(spark, schema_ddl, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_text_df(spark, texts):
    return frame(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator uses internally."""
    common_names = [
        "id",
        "row",
        "key",
        "group",
        "size",
        "label",
        "node",
        "salt",
        "score",
        "count",
        "a.b",
    ]
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in dict.fromkeys([*common_names, *names]))
    )


def collect_sorted_tuples(df):
    return sorted((tuple(row.values()) for row in df.toArrow().to_pylist()), key=repr)


def assert_rows_equal(df, expected):
    assert collect_sorted_tuples(df) == sorted(map(tuple, expected), key=repr)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def brute_force_components(ids, is_linked):
    """Map each id to the minimum id in its connected component by comparing all pairs.

    ``is_linked`` takes two indices into ``ids``.
    """
    components = []
    for i in range(len(ids)):
        adjacent = [
            component
            for component in components
            if any(is_linked(i, j) for j in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{i}.union(*adjacent)]
    return {
        ids[i]: min(ids[j] for j in component)
        for component in components
        for i in component
    }


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
