"""Small tables full of edge cases. All names, card numbers and broken files are made up for the tests."""

import csv
import io
import json
import math
import random
import warnings
import zipfile
from datetime import datetime, timedelta

from cardsift.schema import CATEGORIES, FEATURES, INDICATORS, INPUTS, NUMERICS

NAN, INF = math.nan, math.inf
JULY = datetime(2024, 7, 1)
JULY_SECONDS = 1_719_792_000
DAY = 86_400


def make_transaction(row_idx, **changes):
    """A sound transaction whose values follow from its number; every fifth is a large, fraudulent one."""
    chance = random.Random(row_idx)
    is_fraud = int(row_idx % 5 == 0)
    lat = chance.uniform(25, 48)
    long = chance.uniform(-120, -70)
    return {
        "row_idx": row_idx,
        "trans_date_trans_time": "2024-07-01 00:00:00",
        "cc_num": 1000 + row_idx % 7,
        "merchant": f"Shop {row_idx % 11}",
        "category": chance.choice(CATEGORIES[:4]),
        "amt": (
            chance.randrange(30_000, 90_000) / 100
            if is_fraud
            else chance.randrange(100, 20_000) / 100
        ),
        "first": "Ana",
        "last": "Example",
        "gender": chance.choice("FM"),
        "street": "1 Test Row",
        "city": "Testville",
        "state": "QX",
        "zip": chance.randrange(1000, 99_999),
        "lat": lat,
        "long": long,
        "city_pop": chance.randrange(50, 500_000),
        "job": "Tester",
        "dob": "1980-01-01",
        "trans_num": f"{row_idx:032x}",
        "unix_time": JULY_SECONDS + row_idx * 40_000,
        "merch_lat": lat + chance.uniform(-1, 1),
        "merch_long": long + chance.uniform(-1, 1),
        "is_fraud": is_fraud,
        **changes,
    }


DEFECTS = [
    *(
        {name: None}
        for name in (*INPUTS, "is_fraud", "unix_time", "cc_num", "merchant")
    ),
    *({"amt": amount} for amount in (NAN, INF, -INF, 0.0, -0.0, -900.5, 1e9, -1e9)),
    *({"gender": gender} for gender in ("f", " M", "")),
    *(
        {"category": name}
        for name in (
            "",
            "Travel",
            "home ",
            "é",
            "e\u0301",
            "\uffee",
            "😀",
            "it's",
            "a.b",
        )
    ),
    *(
        {"unix_time": seconds}
        for seconds in (
            -1,
            0,
            DAY - 1,
            253_402_300_799,
            253_402_300_800,
            2**63 - 1,
            -(2**63),
        )
    ),
    {"zip": -1, "city_pop": -1},
    {"zip": 0, "city_pop": 0},
    {"merch_lat": NAN},
    {"is_fraud": 2},
    {"is_fraud": -1},
    {"merchant": ""},
    {"cc_num": None, "amt": 5000.0},
    {"cc_num": 77, "amt": 5000.0, "unix_time": None},
    {"cc_num": 78, "amt": 5000.0, "unix_time": JULY_SECONDS},
    {"cc_num": 78, "amt": 6000.0, "unix_time": JULY_SECONDS},
    {"cc_num": 78, "amt": 7000.0, "unix_time": None},
    {"street": ' a "quoted", back\\slashed\nstreet '},
]


def export(start, own_category):
    """Sound rows, rows with each defect, and verbatim repeats, re-exports and corrections of some of them."""
    rows = [make_transaction(start + place) for place in range(90)]
    rows += [
        make_transaction(start + 100 + place, **defect)
        for place, defect in enumerate(DEFECTS)
    ]
    rows.append(make_transaction(start + 199, category=own_category))
    again = [
        {**row, "row_idx": start + 200 + place}
        for place, row in enumerate(rows[85:115])
    ]
    corrected = [
        {**rows[1], "row_idx": start + 300, "amt": 4321.0},
        {**rows[2], "row_idx": start + 301, "is_fraud": 1},
        {**rows[5], "row_idx": start + 302, "amt": None},
        {**rows[5], "row_idx": start + 303, "amt": NAN},
    ]
    return corrected + rows + again + rows[80:110] + [rows[0]] * 40


def scaler(amount_scale=100.0):
    known = {
        "amt": (70.0, amount_scale),
        "zip": (45_000.0, 28_000.0),
        "city_pop": (40_000.0, 200_000.0),
    }
    return [
        dict(zip(("feature", "mean", "scale"), (name, *known.get(name, (0.0, 50.0)))))
        for name in NUMERICS[::-1]
    ]


def make_logistic_version(number, created_at=JULY, intercept=-2.0):
    weights = {name: 0.01 * (place - 10) for place, name in enumerate(FEATURES)} | {
        "amt": 1.5
    }
    return {
        "model_version": number,
        "run_id": f"registered-{number}",
        "created_at": created_at,
        "family": "logistic",
        "scaler": scaler(100.0 + number),
        "intercept": intercept,
        "weights": [
            {"feature": name, "weight": weights[name]} for name in sorted(weights)
        ],
        "nodes": [],
    }


def make_forest_version(number, created_at=JULY):
    """A lone leaf, a small tree with scattered numbers, and a chain that is deeper than any trained tree."""

    def split(tree_no, node_no, feature, threshold, left_no, right_no):
        return dict(locals())

    def leaf(tree_no, node_no, fraud_share):
        return dict(locals())

    nodes = [
        leaf(9, 0, 0.5),
        split(2, 0, "amt", 1.0, 40, 7),
        split(2, 40, "gender", 0.0, 3, 11),
        split(2, 7, INDICATORS[0], 0.5, 90, 5),
        *(
            leaf(2, node_no, share)
            for node_no, share in ((3, 0.0), (11, 0.25), (90, 1.0), (5, 0.5))
        ),
        *(
            split(4, depth, "amt", depth / 16, 100 + depth, depth + 1)
            for depth in range(40)
        ),
        *(leaf(4, 100 + depth, depth / 64) for depth in range(40)),
        leaf(4, 40, 0.75),
    ]
    random.Random(number).shuffle(nodes)
    return {
        **make_logistic_version(number, created_at, 0.0),
        "family": "forest",
        "weights": [],
        "nodes": nodes,
    }


def make_score_request(request_id, **changes):
    inputs = {
        name: value
        for name, value in make_transaction(request_id, **changes).items()
        if name in INPUTS
    }
    return {
        "request_id": request_id,
        "requested_at": JULY + timedelta(hours=6 * request_id),
        **inputs,
    }


def feature_row(line_no, split_name="train", **changes):
    chance = random.Random(line_no)
    is_fraud = int(chance.random() < 0.4)
    return {
        "line_no": line_no,
        "split_name": split_name,
        **dict.fromkeys(FEATURES, 0),
        **{name: chance.gauss(0, 1) for name in NUMERICS},
        "amt": chance.gauss(3 * is_fraud, 1),
        "gender": chance.randrange(2),
        chance.choice(INDICATORS): chance.randrange(2),
        "is_fraud": is_fraud,
        **changes,
    }


def make_stored_object(name, content, hours=0):
    file_bytes = content.encode() if isinstance(content, str) else content
    return {
        "object_name": name,
        "stored_at": JULY + timedelta(hours=hours),
        "file_bytes": file_bytes,
    }


def to_csv(rows):
    """Transactions as the text of an export file."""
    content = io.StringIO()
    writer = csv.writer(content)
    writer.writerow("" if name == "row_idx" else name for name in rows[0])
    writer.writerows(row.values() for row in rows)
    return content.getvalue()


def make_zip(*members):
    """A ZIP file of (path, content) pairs. Members are stored uncompressed, and a path may occur twice."""
    content = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(content, "w") as container:
        warnings.simplefilter("ignore")
        for path, member in members:
            container.writestr(path, member)
    return content.getvalue()


def archive(archive_id, zip_bytes, hours=0):
    return {
        "archive_id": archive_id,
        "fetched_at": JULY + timedelta(hours=hours),
        "zip_bytes": zip_bytes,
    }


def raw_files():
    known = make_transaction(1)["trans_num"]
    numerics = ",".join(NUMERICS)
    return [
        make_stored_object(
            "train/a.csv",
            f",trans_num,amt,is_fraud\n0,{known},1.5,0\n1,new,2,1\n2,new,3,1\n3,,4,0\n",
        ),
        make_stored_object(
            "train/b.CSV", "\ufefftrans_num,amt\r\nnew,5\r\n\r\nother,NA\r\nother,1e2"
        ),
        make_stored_object(
            "train/0 é.csv",
            '\ufeff"amt","","trans_num",note\n"7","+3",other,x\n8\n1,2,3,4,5\n',
            hours=30,
        ),
        make_stored_object(
            "train/quoted.csv",
            'street,job,amt\n"a,b","say ""hi""",1\n"two\r\n\nlines","""",2\n a\\ ,"NA",\n',
        ),
        make_stored_object(
            "train/numbers.csv",
            "zip,is_fraud,amt\n1.0,0,1\n1,2147483648,1\n9223372036854775808,0,1\n-9223372036854775808,-1,-.5\n"
            ' 1,0,1\n1,yes,1\n1,0,"12,50"\n1,0,inf\n1,0,1d\n1,0,0x10\n1,0,5.\n007,+1,1E-3\n1,0,"1\n"\n,,\n1,0,1,\n',
        ),
        make_stored_object("train/one column.csv", 'city\n""\n \nNone\nnone\n'),
        make_stored_object("train/empty.csv", ""),
        make_stored_object("train/mark only.csv", "\ufeff\n\n"),
        make_stored_object("train/header only.csv", "\n\namt,zip\n"),
        make_stored_object("train/notes.txt", b"\xff\xfe not a table"),
        make_stored_object("train/a.csv.bak", "amt\n1\n", hours=72),
        make_stored_object("trainer/a.csv", "trans_num,amt\nelsewhere,1\n"),
        make_stored_object("loose.csv", "amt,all_null\n1,\n2,null\n", hours=23),
        make_stored_object(
            "test/sound.csv",
            f"{numerics},is_fraud\n900,1,1,1,1,1,1,1\n900,1,1,1,1,1,1,1\n5,1,1,1,1,1,1,1\n900,1,1,1,1,1,1,0\n"
            "5,1,1,1,1,1,1,0\n,1,1,1,1,1,1,0\n5,1,1,1,1,1,1,2\n5,1,1,1,1,1,1\n5,1,1,1,1,1,1,0,9\n",
        ),
        make_stored_object("test/no rows.csv", f"{numerics},is_fraud,category\n"),
        make_stored_object("test/no label.csv", f"{numerics}\n1,1,1,1,1,1,1\n"),
        make_stored_object("test/no numerics.csv", "amt,is_fraud\n1,1\n"),
        make_stored_object("test/empty.csv", ""),
    ]


def make_payload_body(columns, data):
    return json.dumps(
        {"dataframe_split": {"columns": columns, "data": data}}, ensure_ascii=False
    )


WELL_FORMED_BODIES = [
    make_payload_body(
        list(FEATURES), [[place / 2] * len(FEATURES) for place in range(-3, 9)]
    ),
    make_payload_body(
        ["gender", "amt"],
        [[0.8, 9], [-1.7, -9], [1.0, 1e-7], [None, 999_999_999_999_999]],
    ),
    make_payload_body(
        ["Amt", "note", ""], [[9, "text", None], [True, {"a": [1]}, [2.5]]]
    ),
    make_payload_body(["amt", "zip"], [[9, 1], [None, 1]]),
    make_payload_body(["amt"], []),
    make_payload_body([], [[], []]),
    ' {"dataframe_split": {"data": [[1E1]], "index": [0], "columns": ["\\u0061mt"]}, "params": {}}\n',
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    make_payload_body(["amt"], [[1]])[:-3],
    make_payload_body(["amt"], [[1]]) + " trailing",
    make_payload_body(["amt"], [[1]]) + "]",
    make_payload_body(["amt"], [[1]]) + ", 1",
    "[" + make_payload_body(["amt"], [[1]]) + "]",
    make_payload_body(["amt"], [[1]]).replace('"', "'"),
    '{"inputs": [[1]]}',
    '{"dataframe_split": []}',
    '{"dataframe_split": {"columns": ["amt"]}}',
    '{"dataframe_split": {"data": []}}',
    '{"Dataframe_Split": {"columns": [], "data": []}}',
    *(
        make_payload_body(columns, [[1, 2]])
        for columns in (
            ["amt", "amt"],
            ["amt", 1],
            ["amt", None],
            "ab",
            {"amt": 0, "zip": 1},
        )
    ),
    *(
        make_payload_body(["amt", "gender"], [[1, 1], row])
        for row in ([1], [1, 1, 1], None, 5, "ab", {"amt": 1, "gender": 1})
    ),
    *(
        make_payload_body(["amt", "gender"], [[1, 1], [1, cell]])
        for cell in ("F", "1", "", True, [1], {}, 1e15, -(10**30))
    ),
    *(make_payload_body(["amt"], data) for data in ({}, "", 3, None)),
]


def make_training_run(run_id, job_id, val_recall, hours=0, run_status="FINISHED"):
    return {
        "run_id": run_id,
        "job_id": job_id,
        "family": "logistic",
        "started_at": JULY + timedelta(hours=hours),
        "run_status": run_status,
        "val_recall": val_recall,
    }


def training_runs():
    return [
        make_training_run("registered-2", 1, 0.5),
        make_training_run("better but too late", 1, 0.9),
        make_training_run("tie-later", 2, 0.7, hours=9),
        make_training_run("tie-earlier-b", 2, 0.7, hours=8),
        make_training_run("tie-earlier-a", 2, 0.7, hours=8),
        make_training_run("done", 3, 0.8),
        make_training_run("running", 3, None, run_status="RUNNING"),
        make_training_run("finds nothing", 4, 0.0),
        make_training_run("not a number", 5, NAN),
        make_training_run("infinite", 5, INF),
        make_training_run("modest", 5, 0.1, hours=8),
        make_training_run("first of all", 6, 0.3, hours=-5),
        make_training_run("other spelling", 7, 0.3, run_status="finished"),
    ]


def make_tables():
    """All tables of a data folder. The newest version is a forest, and older than the one before it."""
    requests = [make_score_request(number) for number in range(60)]
    requests += [
        make_score_request(100 + place, **defect)
        for place, defect in enumerate(DEFECTS)
    ]
    splits = ["train", "train", "train", "val", "test"]
    spoiled = [
        {"amt": None},
        {"amt": NAN},
        {"lat": -INF},
        {"gender": None},
        {"is_fraud": 2},
        {"zip": 5e-324},
    ]
    return {
        "card_txns": export(0, "only_in_training"),
        "holdout_txns": [
            *export(1000, "never_seen"),
            make_transaction(1500, category=CATEGORIES[-1]),
        ],
        "raw_files": raw_files(),
        "dataset_archives": [],
        "feature_rows": [
            *(feature_row(place**3 - 5000, splits[place % 5]) for place in range(200)),
            *(
                feature_row(10**12 + place, splits[place % 5], **spoiled[place % 6])
                for place in range(30)
            ),
            feature_row(10**13, "Train"),
        ],
        "score_requests": requests + requests[::3],
        "serving_payloads": [
            {"payload_id": number, "received_at": JULY, "body": content}
            for number, content in enumerate(WELL_FORMED_BODIES + MALFORMED_BODIES)
        ],
        "model_versions": [
            make_logistic_version(9, JULY + timedelta(days=30)),
            make_forest_version(10, JULY + timedelta(days=10)),
            make_logistic_version(2, JULY + timedelta(days=2), intercept=-1.0),
            make_forest_version(3, JULY + timedelta(days=6)),
        ],
        "training_runs": training_runs(),
    }
