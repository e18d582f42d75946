"""Small edge-case input tables. All data, including the malformed JSON, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vicinal.jobs.tables import TABLES

# The last two keys sort in this order in UTF-8, but in reverse order in UTF-16.
EDGE_CASE_KEYS = ["a", "A", "a ", " ", "é", "é", "it's", "${x}", "～", "😀"]
CATEGORIES = [
    "news",
    "news",
    "news",
    "News",
    "",
    " news",
    "art AND craft",
    "é/=%",
    None,
]
CONCEPTS = ["x", "x", "X", "", "a, b", "p AND q", "(r)", "ж", "back\\slash", None]
WORDS = (
    "the the The quantum physics AND and x_1 naïve Kelvin İstanbul ΟΔΟΣ 42 ٤٢".split()
)
FILTERS = [
    None,
    "",
    "  ",
    "category = 'news'",
    "category='art AND craft'  AND  pub_year>2001",
    "category = ''",
    "category = 'news' AND category = 'News'",
    "category = 'pub_year > 5'",
    "pub_year >= 2003 AND pub_year > 2000",
    "pub_year > -1",
    "view_count > 9223372036854775807",
    "view_count >= 9223372036854775807",
    "view_count >= -99999999999999999999999999999999",
    "concepts CONTAIN_ANY ('a, b','(r)') AND concepts CONTAIN_ANY ( 'x' , '' )",
    "concepts CONTAIN_ANY('p AND q', 'back\\slash') AND view_count > 0",
    "concepts CONTAIN_ANY ()",
    "category = 'news' and pub_year > 1",
    "category = 'news' AND",
    "pub_year < 2003",
    "pub_year > 2003.5",
    "rating > 1",
    "category = 'news",
]
FIELD_SPECS = [
    ("notes", "vec", "vector_fp32", 3, True, None, None),
    ("notes", "label", "string", None, None, None, None),
    ("notes", "count", "uint32", None, True, None, None),
    ("notes", "big", "uint64", None, True, None, None),
    ("notes", "small", "int32", None, True, None, None),
    ("notes", "wide", "int64", None, True, None, None),
    ("notes", "ratio", "float", None, True, None, None),
    ("notes", "exact", "double", None, True, None, None),
    ("notes", "flag", "bool", None, True, None, None),
    ("Lists 1/2", "vec", "vector_fp32", 1, None, "l2", "flat"),
    ("Lists 1/2", "terms", "sparse_fp32", None, None, None, None),
    ("Lists 1/2", "tags", "array_string", None, True, None, "invert"),
    ("Lists 1/2", "ids", "array_int32", None, True, None, None),
    ("Lists 1/2", "serials", "array_int64", None, True, None, None),
    ("Lists 1/2", "marks", "array_float", None, True, None, None),
    ("unused", "vec", "vector_fp32", 3, None, "mips_l2", "ivf"),
    ("unused", "other", "vector_fp32", 5, None, "ip", None),
    ("unused", "strange", "vector_fp32", 3, None, "hamming", None),
]
JSON_VALUES = (
    """null true "7" "" "é\\n\\"" 0 -1 7 7.0 7.5 1e2 1e39 1e999 2147483647 2147483648
4294967295 4294967296 9223372036854775807 9223372036854775808 -9223372036854775808
18446744073709551615 18446744073709551616 [] [1] [1,2,3] [1.5,2,3e-1] [1,null,3] [1,"2",3] [1e39]
[2147483648] ["a",""] ["a",null] [[1]] [true] {} {"0":1,"4294967295":-0.5} {"4294967296":1}
{"-1":1} {"x":1} {"1":null} {"1":"2"} {"1":1e39}""".split()
)
MALFORMED_JSON_LINES = [
    None,
    "",
    " ",
    "null",
    "[1]",
    "7",
    '"x"',
    '{"pk":"a"',
    "{} {}",
    "{},{}",
    "{}] x",
]

# Generated timestamps fall both before and after the schema change.
START_TIME = datetime(2026, 3, 7, 23, tzinfo=UTC)


class _RowGenerator(random.Random):
    def dense(self, dims: int, checked: bool = False) -> list | None:
        """Generate a dense vector, usually valid; a third are multiples of the same vector."""
        regular = [self.gauss(0, 1) for _ in range(dims)]
        collinear = [self.choice([1.0, 1.0, 2.0])] * dims
        edge_cases = [
            [0.0] * dims,
            [x * 1e-30 for x in regular],
            [x * 1e-6 for x in regular],
        ]
        edge_cases += [
            [value, *regular[1:]] for value in (nan, inf, -inf, 65519.0, 65520.0)
        ]
        if not checked:
            edge_cases += [None, [], regular[1:], [*regular, 1.0], [None, *regular[1:]]]
        return self.choices([regular, collinear, self.choice(edge_cases)], [11, 7, 3])[
            0
        ]

    def sparse(self, checked: bool = False) -> list | None:
        indices = {
            0,
            *self.sample([1, 2, 3, 5, 8, 2**31, 2**32 - 1], self.randrange(4)),
        }
        regular = [
            (index, self.choice([0.0, -1.5, 0.25, self.random()])) for index in indices
        ]
        self.shuffle(regular)
        edge_cases = [
            [],
            [(77, 1.0)],
            [(1, nan)],
            [(1, inf)],
            [(1, None)],
            [(-1, 1.0)],
            [(2**32, 1.0)],
        ]
        return (
            regular
            if self.random() < 0.85
            else self.choice(edge_cases + ([] if checked else [None]))
        )

    def some(self, values: list, max_size: int = 4) -> list | None:
        return (
            None
            if self.random() < 0.1
            else self.choices(values, k=self.randrange(max_size + 1))
        )

    def text(self, max_words: int, separator: str = " ") -> str | None:
        words = self.some(WORDS, max_words)
        return None if words is None else separator.join(words)

    def key(self, existing_keys: list[str]) -> str | None:
        """Pick a primary key, skewed so that a third of the writes go to one hot key."""
        return self.choice(
            [
                existing_keys[0],
                self.choice(existing_keys),
                self.choice([None, "", *"nopqrstuvw"]),
            ]
        )

    def moment(self) -> datetime:
        return START_TIME + timedelta(minutes=self.randrange(-90, 300))

    def article(self, key: str | None, checked: bool) -> dict:
        return {
            "pk": key,
            "publisher_id": self.choice([7, 7, 1, 2, 2**40, None]),
            "category": self.choice(CATEGORIES),
            "pub_year": self.choice([None, 0, 2000, 2002, 2004, 9999]),
            "title": self.choice(
                ["", "One", "Two", "Three", "Four", "Five" if checked else None]
            ),
            "body": self.text(
                self.choice([3, 12, 400]), self.choice([" ", ",\t", "-\n"])
            ),
            "concepts": self.some(CONCEPTS),
            "section_ids": self.some([0, 1, 2, -1, None]),
            "review_marks": self.some([1.5, nan, None]),
            "view_count": self.choice(
                [None, -1, 0, 2**32 - 1, 2**32, 2**63 - 1, -(2**63)]
            ),
            "rating": self.choice([None, 1.0, 4.5]),
            "is_public": self.choice([True, True, False, None]),
            "content_vec": self.dense(64, checked),
            "title_vec": self.dense(32, checked),
            "sparse_vec": self.sparse(checked),
        }

    def write(self, seq: int, existing_keys: list[str]) -> dict:
        ops = [
            "insert",
            "insert",
            "upsert",
            "update",
            "update",
            "update",
            "delete",
            "DELETE",
            None,
        ]
        fields = [
            "title",
            "pub_year",
            "content_vec",
            "body",
            "title_vec",
            "pk",
            "Title",
            None,
        ]
        return self.article(self.key(existing_keys), checked=False) | {
            "seq": seq,
            "issued_at": self.moment(),
            "arrived_at": self.moment(),
            "op": self.choice(ops),
            "set_fields": self.some(fields),
        }

    def request(self, request_id: int) -> dict:
        return self.article(None, checked=False) | {
            "request_id": request_id,
            "top_k": self.choice([None, -1, 0, 1, 3, 10, 2**31 - 1]),
            "match_text": self.text(3),
            "fts_expr": self.text(2, " AND "),
            "min_year": self.choice([None, 0, 2003, 10000]),
            "filter_expr": FILTERS[request_id % len(FILTERS)],
        }

    def multi_request(self, multi_id: int) -> dict:
        def make_subquery() -> dict | None:
            field_name = self.choice(
                ["content_vec", "title_vec", "sparse_vec"] * 12 + ["other", None]
            )
            subquery = {
                "field_name": field_name,
                "dense": self.dense(32 if field_name == "title_vec" else 64),
                "sparse": self.sparse(),
                "candidates": self.choice([None, 1, 5, 50, 2**31 - 1] * 5 + [0]),
            }
            return self.choice([None] + 40 * [subquery])

        subqueries = [
            make_subquery() for _ in range(self.choice([0, 1, 2, 2, 2, 2, 2, 3, 3]))
        ]
        weights = [
            self.choice([0.5, 0.25, 2.0, 0.0, -1.0] * 4 + [nan, None])
            for _ in subqueries
        ]
        return {
            "multi_id": multi_id,
            "top_k": self.choice([None, 0, 2, 10, 10, 500]),
            "arms": None if multi_id == 0 else subqueries,
            "rank_constant": self.choice([None, None, 0, 1, 60, -1, 2**31 - 1]),
            "weights": self.choice(
                [None, None, None, weights, weights, weights, [*weights, 1.0]]
            ),
            "min_year": self.choice([None, None, 2003, 10000]),
        }

    def redelivered(self, rows: list[dict]) -> list[dict]:
        """Duplicate and shuffle rows to simulate out-of-order, at-least-once delivery."""
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _make_json_lines() -> list[tuple]:
    valid_docs = {
        "notes": {"vec": [1, 2, 3], "label": "x"},
        "Lists 1/2": {"vec": [0.5], "terms": {}},
    }
    lines = [
        (collection, text)
        for collection in ("notes", "NOTES", None)
        for text in MALFORMED_JSON_LINES
    ]
    for collection, valid_fields in valid_docs.items():
        for field in [
            "pk",
            "extra",
            *(spec[1] for spec in FIELD_SPECS if spec[0] == collection),
        ]:
            for value in [None, *JSON_VALUES]:
                record = {"pk": f"k{len(lines)}", **valid_fields}
                encoded = {key: json.dumps(item) for key, item in record.items()} | {
                    field: value
                }
                json_body = ", ".join(
                    f'"{key}": {item}' for key, item in encoded.items() if item
                )
                lines.append((collection, f" {{{json_body}}}\t"))
        lines += [(collection, json.dumps({"pk": "twice", **valid_fields}))] * 2
        for first_pk, last_pk in ((7, "last counts"), ("first does not", 7)):
            duplicate_key_json = (
                json.dumps({"pk": first_pk, **valid_fields})[:-1]
                + f', "pk": {json.dumps(last_pk)}}}'
            )
            lines.append((collection, duplicate_key_json))
    return lines


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    gen = _RowGenerator(seed)
    keys = EDGE_CASE_KEYS + [f"doc-{i}" for i in range(130)]
    spec_columns = StructType.fromDDL(TABLES["field_specs"]).names
    specs = [
        dict(zip(spec_columns, (100 + i, *spec))) for i, spec in enumerate(FIELD_SPECS)
    ]
    vector_specs = [spec for spec in specs if spec["dims"]]
    targets = [*vector_specs, specs[1], {"collection_name": None, "field_name": "vec"}]
    return {
        "articles": [gen.article(key, checked=True) for key in keys],
        "article_feed": gen.redelivered(
            [
                gen.article(gen.key(keys), checked=False)
                | {"feed_id": 3 * i - 20, "batch_id": i // 9}
                | {"sent_at": gen.moment(), "arrived_at": gen.moment()}
                for i in range(120)
            ]
        ),
        "write_log": gen.redelivered(
            [gen.write(i**3 - 50, keys[:25]) for i in range(240)]
        ),
        "field_specs": specs[::-1],
        "import_lines": [
            {"line_id": i, "collection_name": collection, "json_text": text}
            for i, (collection, text) in enumerate(_make_json_lines())
        ][::-1],
        "field_vectors": [
            {
                "pk": key,
                "spec_id": spec["spec_id"],
                "vec": gen.dense(spec["dims"]) or [],
            }
            for spec in [*vector_specs, {"spec_id": 999, "dims": 7}]
            for key in keys[:30]
        ],
        "search_requests": [gen.request(i) for i in range(2 * len(FILTERS))],
        "multi_requests": [gen.multi_request(i) for i in range(70)],
        "routed_requests": [
            target | {"routed_id": i, "vec": gen.dense(target.get("dims") or 3)}
            for i, target in enumerate(targets * 5)
        ],
        "search_log": gen.redelivered(
            [
                gen.article(None, checked=False)
                | {"search_id": i, "asked_at": gen.moment(), "arrived_at": gen.moment()}
                for i in range(60)
            ]
        ),
        "judgments": [
            {
                "judgment_id": i,
                "request_id": gen.choice([3, gen.randrange(50), gen.randrange(50)]),
                "pk": gen.choice([*keys[:40], "gone"]),
                "grade": gen.choice([None, -1, 0, 0, 1, 2, 3]),
                "judged_at": gen.moment(),
            }
            for i in range(500)
        ],
        "embeddings": [
            {"vec_id": 50 - i, "embedding": gen.dense(64)} for i in range(70)
        ],
        "documents": [{"doc_id": i, "text": gen.text(300, ". ")} for i in range(20)],
    }


def write_table(rows: list[dict], table_name: str, file_path: Path) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), file_path)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write each table as three Parquet files, so that tasks have partial results to merge."""
    for table_name, rows in generate_edge_case_rows(seed).items():
        (output_dir / f"{table_name}.parquet").mkdir()
        for part in range(3):
            write_table(
                rows[part::3],
                table_name,
                output_dir / f"{table_name}.parquet" / f"{part}.parquet",
            )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for table_name in TABLES:
        write_table([], table_name, output_dir / f"{table_name}.parquet")
    return str(output_dir)
