"""A small county dataset of edge cases. All data, including the corrupt files, is synthetic."""

import gzip
import math
import struct
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import cycle

import pyarrow as pa

from tests.plain.basics import BOM, FEED_HEADER, DEFAULT_MISSING_TOKENS
from tests.support import parquet_bytes, corrupt_first_page

HEADER = ",".join(FEED_HEADER).encode()

INTEGERS = [
    "0",
    "-0",
    "+7",
    " 12 ",
    "01001",
    "9223372036854775807",
    "-9223372036854775808",
    "0" * 70 + "5",
]
FLOATS = [
    "7.",
    ".5",
    "1E+3",
    " -2.5e-3 ",
    "inf",
    "-Infinity",
    "+INF",
    "1e-999",
    "9" * 30 + ".0",
]
FLOATS += ["1.7976931348623157e308"]
NEAR_NUMBERS = [
    "9223372036854775808",
    "1e999",
    "12d",
    "1f",
    "0x1p3",
    "1_000",
    " inf",
    "inf ",
    "1\n",
    "\t1",
    "١٢",
]
MALFORMED_NUMBERS = [".", "-", "+", "e5", "1e", "--1", "1 2"]
NEAR_MISSING_TOKENS = [" ", "na", "Null", " NA", "NATION", "?", "unknown"]
TEXT_VALUES = [
    *NEAR_NUMBERS,
    *MALFORMED_NUMBERS,
    *NEAR_MISSING_TOKENS,
    " true",
    "yes",
    "t",
    "İnf",
    "falſe",
    "日本",
    "x" * 300,
]
DATES = ["2024-02-29", "2023-02-29", "0001-01-01", "0000-01-01", "1582-10-10"]
DATES += ["2024-1-1", " 2024-01-01", "2024-01-01T00"]
MONEY = ["1.005", "-1.005", "0.004", "999999999999.994", "999999999999.995"]
MONEY += ["1e3", " 5. ", "0e99", "1e-400", "inf", "$5"]
PARCEL_REFS = ["9" * 20, "9" * 21, " -42 ", "+0", "1.0", "1e2"]

EDGE_CASE_FILES = [
    None,
    b"",
    BOM,
    b" \n\r\n  ",
    b'"never closed',
    HEADER,
    BOM
    + HEADER
    + b'\r\n1,AB,"Birch, City of",01001,+12,inf,TRUE,2024-01-01,"two\r\nlines\nhere"\r\n'
    b"\r\n,,,,,,,,\r\n2,NA\r\n",
    b"\n  \n" + HEADER + b'\n3,ab,Do\xf1a,2, 7 ,1E+3,false,x, say "hi" \\\n   \n'
    b'4,AB ,"",3,-9,.5,"True","NA","a ""b"" ,#"\n  ',
    HEADER
    + b'\n5,A/B=%41,#x,4,NULL,-0.0,,,"  "' * 2
    + b'\n6,\xc3\x91,\xed\xa0\x80,5,1,2,true,",",""""',
    HEADER + b'\n7,AB,x,1,1,1,true,d,"cut\noff ""here',
    HEADER + b"\n8,AB\n9,AB,x,1,1,1,true,d,n,\n,,,,,,,,,\n",
    b"STATE , report_id,Sender,state,other\nCD,10,me,EF,z\nGH\n",
    b'"report_id"'
    + HEADER.removeprefix(b"report_id")
    + b"\n11,CD,n\x00l,6,2,3,false,d,\\N",
]

UPLOADS = [
    (
        "names.csv",
        b"a,a,,A,a.1,Unnamed: 2,,\xc3\x91,\xc3\xb1, a,NA,`x`,${y}\n1,2.5,true,x,,01\n",
    ),
    ("names.csv", b"a,a,a.1\n"),
    ("names.csv", b"a,b\n1,2,3\n"),
    ("names.csv", b"a,A\ntrue,1\n"),
    ("Names.csv", b",\n,\n"),
    ("../up.csv", b'""\n""\n'),
    (
        "wide.csv",
        b"n,z,d,t\n9007199254740993,-007,2024-02-30,2024-01-01 24:00:00\n0.5,0,2024-02-29,2024-01-01 23:59:59\n"
        b"9223372036854775807, 00 \n9007199254740992\n-9223372036854775808\n",
    ),
    ("twin1.csv", b"k,v\n1,NA\n2,x\n2,x\n"),
    ("twin2.csv", BOM + b'"k",v\r\n"2",x\r\n\r\n1\r\n2,x'),
    ("twin3.csv", b"k,v\n1,\n1,\n2,x\n"),
    ("twin4.csv", b"K,v\n1,NA\n2,x\n2,x\n"),
    *(
        (
            f"chain{start}.csv",
            ",".join(f"c{index}" for index in range(start, start + 7)).encode(),
        )
        for start in range(9)
    ),
    ("seven.csv", b"p,q,r,s,t,u,v"),
    ("ten.csv", b"P, q ,r,s,t,u,v,w,x,y"),
    ("eleven.csv", b"p,q,r,s,t,u,v,1,2,3,4"),
    *((f"odd{index % 4}.csv", body) for index, body in enumerate(EDGE_CASE_FILES)),
]

PERMITS = b"permit_no,county,code,units,fee,approved"
POINT_TYPE = pa.struct({"x": pa.float64(), "y": pa.float64()})
LAKE_FILES = {
    "permits/year=2024/month=01/a.csv": (
        BOM
        + PERMITS
        + b'\r\n1,"a\r\nb",01,2,1.5,"True"\r\n  \r\n\r\n2,x,02, 3 \r\n,,,,,\r\n'
    ),
    "permits/year=2024/month=01/b.csv.gz": gzip.compress(
        b"\n \n"
        + PERMITS
        + b'\n3,"say ""x""",03,NA,2,FALSE\n   \n4,y,04,+1,.25,false\r\n '
    ),
    "permits/year=2024/month=01/_try=2.csv": PERMITS + b"\n9,hidden\n",
    "permits/year=2024/month=01/notes.txt": b"not,data\n1,2\n",
    "permits/year=2024/month=02/a.csv": PERMITS,
    "permits/year=2024/month=1/a.csv": PERMITS + b"\n5,z,05,1,1,true\n",
    "permits/year=2024/month=03/_SUCCESS": b"",
    "permits/_temporary/0/a.csv": b'"',
    "parcels/state=NA/a.parquet": parquet_bytes(
        parcel_id=[1, 1], code=["01", "NA"], acres=[1.5, None]
    ),
    "parcels/state=%C3%91+1%/a.parquet": parquet_bytes(
        zoning=[""], acres=[math.nan], code=["02"], parcel_id=[2]
    ),
    "parcels/state=ZZ/a.parquet": parquet_bytes(parcel_id=pa.array([], pa.int64())),
    "parcels/state=__HIVE_DEFAULT_PARTITION__/a.parquet": parquet_bytes(
        parcel_id=[3, 4],
        uses=[["b", None, "a"], []],
        centre=pa.array([None, {"x": None, "y": None}], POINT_TYPE),
    ),
    "parcels/state=NA/.a.crc": b"x",
    "Permits/a.csv": b"name,name,,Name,land share\n1,x,,true,inf\n",
    "one column/d=a%2Fb%3D5%25/a.csv": b'n\n1\n""\n \nNA\n',
    "same_name/code=07/a.csv": b"code,n\n1,2\n",
    "parcels/state=/a.parquet": parquet_bytes(parcel_id=[5]),
    "parcels/state=%4EA/a.parquet": parquet_bytes(parcel_id=[6, 7, 8]),
    "spelled/d=/a.csv": b"n\n1\n2\n",
    "spelled/d=a b/a.csv": b"n\n3\n4\n",
    "spelled/d=a%20b/a.csv": b"\nn\n5\n",
    "spelled/d=__HIVE_DEFAULT_PARTITION__/a.csv": b"n\n6\n",
    "spelled/_d=hidden/a.csv": b"n\n7\n",
    "named twice/d=1/D=2/a.parquet": parquet_bytes(n=[1]),
    "ruined/a.parquet": corrupt_first_page(parquet_bytes(a=range(1000), b=range(1000))),
    "ruined/b.parquet": parquet_bytes(a=[1]),
    "mixed/a.csv": b"a\n1\n",
    "mixed/x/b.parquet": b"PAR1",
    "uneven/a=1/b=2/a.csv": b"a\n1\n",
    "uneven/a=1/b.csv": b"",
    "no_equals/2024/a.csv": b"a\n1\n",
    "zipped/a.csv": gzip.compress(b"a\n1\n", mtime=0),
    "zipped/b.csv.gz": b"a\n1\n",
    "zipped/c.csv": b"a\n1\x00\n",
    "cut/a.parquet": parquet_bytes(a=[1])[:-3],
    "cut/b.parquet": parquet_bytes(a=[1], b=[2]),
    "cut/c.parquet": b"PAR1\xff\xff\xff\x7fPAR1",
    "cut/d.parquet": b"PAR1garbage!\x08\x00\x00\x00PAR1",
    "blank/a.csv.gz": b"",
    "reordered/a.csv": b"a,b\n",
    "reordered/b.csv": b"b,a\n",
    "clash/a.parquet": parquet_bytes(a=[1, 2], b=["x", "y"]),
    "clash/b.parquet": parquet_bytes(a=pa.array([1], pa.int32())),
    "stray.csv": b"a\n1\n",
    "notes/readme.txt": b"nothing",
}


def make_timestamp(index):
    """Return a timestamp from a repeating, out-of-order sequence that spans the 2023/2024 year boundary."""
    return datetime(2024, 1, 1) + timedelta(days=(index * 3 % 5 - 2) * 20)


def _county_rows():
    columns = [
        ["AB", "ab", "AB ", "NA", "", None, "A/B", "é", "-999"],
        TEXT_VALUES,
        INTEGERS + sorted(DEFAULT_MISSING_TOKENS),
        ["1", "2", "-999", "-", "?", "3"],
        INTEGERS + FLOATS,
        ["true", "FALSE", "tRuE", None],
        DATES + ["2020-01-01"] * 13 + [None, "NA"],
        MONEY + ["1"] * 6 + ["", None],
        INTEGERS * 5 + TEXT_VALUES + ["true"],
        PARCEL_REFS + ["nan"],
        ["true", "1"],
        ["", None, "NA"],
        ['a "b"', "l1\nl2", "l1\r\nl2", " pad ", "#", "\\", ",", None, "null"],
    ]
    rows = [
        (row_id, make_timestamp(row_id), *cells)
        for row_id, *cells in zip(range(400), *map(cycle, columns))
    ]
    return rows + rows[:5] + [(400, make_timestamp(0), *[None] * 13)]


def _county_measures():
    columns = [
        ["AB", "ñ", "NA", "", None, "ñx", " A"],
        ["Peña Alta", "x" * 20, "é" * 11, "null", "a\0b\0", None],
        [2020, -1, 2**31 - 1, 0, None],
        [2**63 - 1, -(2**63), 2**53 + 1, 2**53, 0, None, 5],
        [-(2**63), 2**63 - 1, 0, 1, 2, 3, 4, None],
        [
            math.nan,
            math.inf,
            -math.inf,
            -0.0,
            5e-324,
            0.1,
            None,
            2e23,
            struct.unpack("<d", b"\x01\0\0\0\0\0\xf8\xff")[0],
        ],
        [0.1, math.nan, None, -0.0, math.inf],
        [True, False, True, None],
        [Decimal("999999999999.99"), Decimal("-0.01"), None],
        [date(2024, 2, 29), date(1, 1, 1), None],
        [
            datetime(2024, 3, 10, 2, 30, 0, 1),
            datetime(2023, 12, 31, 23, 59, 59, 999999),
        ],
        [
            '"',
            '""',
            "a\\",
            '\\"',
            "l1\r\nl2",
            "\n",
            " ",
            "",
            "#x",
            "a\rb",
            '"a"',
            "NaN",
            None,
            "\ufeffx",
            "\t",
            "x\r",
        ],
    ]
    rows = list(zip(range(150), *map(cycle, columns)))
    return rows + rows[:4] + [(150, *[None] * 10, datetime(2023, 1, 1), None)]


def _record_objects():
    def make_layout(*field_specs):
        return [
            spec and dict(zip(("name", "kind", "width"), spec)) for spec in field_specs
        ]

    default_layout = make_layout(
        ("metro", "bool", 1),
        ("entry_id", "int64", 8),
        ("state", "text", 4),
        ("population", "int64", 8),
        ("area", "float64", 8),
    )
    raw = struct.pack(
        "<Bq4sqd", 7, -1, b"\0a\xf1", 2**53 + 1, math.nan
    ) + struct.pack("<Bq4sqd", 0, 2, b"", 0, -0.0)
    valid_body = gzip.compress(raw)
    invalid_fields = [
        (None, "bool", 1),
        ("a", None, 1),
        ("a", "text", None),
        ("a", "text", 0),
        ("a", "int64", 4),
    ]
    invalid_layouts = [
        None,
        [],
        make_layout(None),
        *map(make_layout, invalid_fields),
        make_layout(("a", "Bool", 1)),
    ]
    invalid_layouts.append(make_layout(("a", "bool", 1), ("a", "bool", 1)))
    bodies = [
        valid_body,
        gzip.compress(raw[:5]) + gzip.compress(raw[5:]),
        gzip.compress(b""),
        gzip.compress(raw[:-1]),
        None,
        b"",
        raw,
        valid_body[:-2],
        valid_body[:-8] + bytes(4) + valid_body[-4:],
        valid_body + b"junk",
    ]
    other_layouts = [
        make_layout(
            ("state", "int64", 8),
            ("State", "text", 2),
            ("county", "text", 3),
            ("households", "float64", 8),
            ("area", "int64", 8),
        ),
        make_layout(("a", "text", 2**31 - 1), ("b", "text", 2**31 - 1)),
    ]
    exports = [(default_layout, body) for body in bodies] + [
        (layout, valid_body) for layout in invalid_layouts + other_layouts
    ]
    return [
        (f"export{index}", make_timestamp(index), *export)
        for index, export in enumerate(exports)
    ]


def _reuploads():
    new_bodies = [
        HEADER + f"\n{report_id},XY,new".encode() for report_id in range(20, 26)
    ]
    events = [
        (1, "feed6", make_timestamp(6), False, new_bodies[0]),
        (2, "feed7", make_timestamp(7) - timedelta(days=1), False, new_bodies[1]),
        (3, "feed8", datetime(2024, 6, 1), True, None),
        (4, "feed8", datetime(2024, 7, 1), False, b'"'),
        (6, "new", datetime(2024, 6, 1), False, new_bodies[2]),
        (5, "new", datetime(2024, 6, 1), True, None),
        (7, "feed12", datetime(2024, 6, 1), False, HEADER),
        (8, "feed9", datetime(2020, 1, 1), False, new_bodies[3]),
        (9, "gone", datetime(2024, 6, 1), True, new_bodies[4]),
        (-1, "FEED6", datetime(2024, 6, 1), False, new_bodies[5]),
    ]
    return events + events[:5]


def build_tables():
    """Return the rows of each table as tuples in column order, keyed by table name."""
    lines = [None, "", "  ", ",", "1,2,3,4,5,6,7,8,9", ",,,,,,,,,"]
    lines += ['1,"a,b', '1,a"b,"c""d",NA,"", x ', '"', '"""', '1,2,3,4,5,6,7,8,",",']
    lines = [
        (index, make_timestamp(index), line) for index, line in enumerate(lines * 2)
    ]
    gzip_body = gzip.compress(b"k,v\n2,x\n1,null\n2,x\n")
    uploads = [(key, None, body) for key, body in UPLOADS] + [
        ("twin5.csv", "gzip", gzip_body),
        ("cut.csv.gz", "gzip", gzip_body[:-3]),
        ("plain.csv.gz", "GZIP", b"k\n1\n"),
        ("plain.csv", "gzip", b"k\n1\n"),
        ("nothing.csv", "gzip", b""),
        ("nothing.csv", "gzip", None),
    ]
    declarations = [
        (0, 0, "boolean"),
        (0, 0, "bigint"),
        (0, 1, "bigint"),
        (0, 2, "double"),
        (0, 2, None),
        (0, 3, "Date"),
    ]
    declarations += [
        (0, 4, "date"),
        (0, 99, "string"),
        (0, -1, "string"),
        (1, 0, "double"),
        (2, 0, "string"),
    ]
    declarations += [(3, 0, "boolean"), (3, 1, "boolean"), (999, 0, "string")]
    declarations += [
        (6, 0, "decimal"),
        (6, 1, "string"),
        (6, 2, "date"),
        (6, 3, "timestamp"),
    ]
    catalog_entries = [
        ("permits", "year=2024/month=01", "lake/permits"),
        ("permits", "year=1999/month=01", "lake/permits"),
        ("parcels", "state=NA", "lake/parcels"),
        ("parcels", "state=00", "elsewhere/parcels"),
        ("clash", "", "lake/clash"),
        ("cut", "", "other"),
        ("gone", "", "lake/gone"),
    ]
    return {
        "county_rows": _county_rows(),
        "county_objects": [
            (f"feed{index}", make_timestamp(index), body)
            for index, body in enumerate(EDGE_CASE_FILES)
        ],
        "county_reuploads": _reuploads(),
        "county_lines": lines + lines[:8] + lines[4:6],
        "county_measures": _county_measures(),
        "upload_objects": [
            (upload_id, key, make_timestamp(upload_id // 2), *rest)
            for upload_id, (key, *rest) in enumerate(uploads)
        ],
        "declared_types": [
            (declaration_id, *declaration)
            for declaration_id, declaration in enumerate(declarations)
        ],
        "lake_objects": [
            (key, make_timestamp(index), body)
            for index, (key, body) in enumerate(LAKE_FILES.items())
        ],
        "record_objects": _record_objects(),
        "crawlers": [
            ("none", None),
            ("blank", []),
            ("gaps", [None, "", "notes", "stray.csv", "../lake"]),
            ("bad", ["cut", "gone"]),
            ("some", ["permits", "permits", None, "PERMITS", "clash"]),
            ("good", ["Permits", "parcels"]),
        ],
        "catalog_entries": [(*entry, make_timestamp(0)) for entry in catalog_entries],
    }
