"""Synthetic strings and file contents for tests. Many are intentionally malformed."""

import json
from datetime import datetime

import pyarrow as pa

PARAMETER_TEXTS = [
    "{'depth': 5, 'rate': np.float64(5e-05), 'weights': 'uniform', 'bootstrap': True, 'limit': None}",
    "{ 'limit':None,'bootstrap':True, 'weights':'uniform', 'rate':0.00005, 'depth':np.int64(5) }",
    "{'depth': 5.0, 'note': 'a, b: }', 'depth': -0.0}",
    "{'note': 'a, b: }', 'depth': 0}",
    "{'depth': '0.0', 'note': 'a, b: }'}",
    "{'flag': 'True', 'empty': ''}",
    "{'flag': True, 'empty': ''}",
    "{'depth': 5, 'rate': 0.0",
    "{'depth': 1e999}",
    "{'depth': nan}",
    "{'depth': 1 'rate': 2}",
    "{'layers': [1, 2]}",
    "{'depth': print('never run')}",
    "{}",
    None,
]

CSV_FILES = {
    "odd.csv": (
        ',a<=3,a[3,"load, peak",a_3, ,flag,nothing\r\n'
        '1,2.5,x,"two\nlines",9223372036854775807,1e3,TRUE,\r\n'
        "\r\n"
        '-2,NA,"say ""hi""", 12,9223372036854775808,.5,false,null\r\n'
        '+3,7,5" disk,,nan,1d,,NA\r\n'
        "4,short\r\n"
        '5,1,x,y,1,1,true,"never closed\r\n'
    ),
    "header_only.csv": "a,b\n",
    "empty.csv": "",
    "long.csv": "n,text\n"
    + "".join(f'{index},"{"x, " * (index % 3)}"\n' for index in range(1_200)),
    "huge_field.csv": 'n,text\n1,"' + 'a""b,\n' * 20_000 + '"\n',
}

ARFF_FILES = {
    "odd.arff": (
        "% a comment that mentions @data\r\n@RELATION made_up\n\n"
        "@Attribute 'wind speed'\tREAL\n"
        "@attribute kind { '<5', 'wet, cold', '?', rail/road}\n"
        "  @attribute remark string\n"
        "@DATA\n"
        "1.5e+01, 'wet, cold', it's fine\r\n"
        "15, '?', '?'\n% skipped\n?, ?, ?\n"
        "-0.0,rail/road,\n0,'<5',x\n"
        "1,RAIL/ROAD,x\ninf,'<5',x\n1,'<5'\n1,'<5',x,y\n"
    ),
    "no_data.arff": "@relation empty\n@attribute a numeric\n",
    "long.arff": "@attribute n integer\n@data\n"
    + "".join(f"{index % 700}\n" for index in range(1_100)),
}

_ENTRIES = [
    {
        "name": "a",
        "class": "linear.Logistic",
        "params": {"C": 0.5, "class_weight": {"0": 1, "1": 3}, "x": None},
    },
    "to do",
    {"name": 7, "model_name": "b", "type": "trees.Forest", "params": [1]},
    {"name": "", "class": "trees.Forest"},
    {"name": "c", "class": None},
    {"name": "c", "class": "trees.Forest", "params": "{}"},
    None,
]
JSON_FILES = {
    "list.json": json.dumps(_ENTRIES, indent=2),
    "wrapped.json": json.dumps(
        {"count": 52, "models": [{"name": f"m{n}", "class": "k"} for n in range(52)]}
    ),
    "keyed.json": (
        '{"z": {"type": "k", "name": "inner"}, "models": {"class": "k"}, '
        '"": {"class": "k"}, "n": 3, "z": {"class": "k"}}'
    ),
    "empty.json": "[]",
    "cut.json": '[{"name": "a", "cl',
    "trailing.json": "[] and more",
    "number.json": "3",
}

_TRIAL_LOG_HEADER = "number,value,duration,params_depth,state\r\n"
RESULT_VERSIONS = [
    (
        "runs/two_words_forest_bayes.csv",
        1,
        _TRIAL_LOG_HEADER + "0,0.1,0 days 00:00:01,3,COMPLETE\r\n" * 9,
    ),
    (
        "runs/two_words_forest_bayes.csv",
        3,
        f"{_TRIAL_LOG_HEADER}0,0.75,1 days 00:01:02.500000,3,COMPLETE\r\n\r\n1,cut\r\n"
        "2,nan,soon,4,\r\n3,,0 days 00:00:07,5,FAIL",
    ),
    (
        "runs/iris_knn_random.csv",
        2,
        "mean_fit_time,params,cv_roc_auc,mean_test_roc_auc\n"
        '0.5,"{\'k\': 1, \'p\': 2}",0.1,"0,875"\n0.5,x,0.2,"0,8\n1.5,x,0.3,\n',
    ),
    ("runs/iris_knn_grid.csv", 2, "dataset,k,cv_roc_auc\n" + "iris,3,0.5\n" * 600),
    ("runs/iris_tree_grid.csv", 2, "dataset,k,cv_roc_auc\n"),
    ("runs/a_b/summary.csv", 2, "value\n0.5\n"),
    ("runs/iris__grid.csv", 2, "value\n0.5\n"),
    ("runs/iris_knn_grid.log", 2, "value\n0.5\n"),
]


def input_files() -> pa.Table:
    files = CSV_FILES | ARFF_FILES | JSON_FILES | {"notes.txt": "a,b\n1,2\n"}
    return pa.table({"file_path": list(files), "body": list(files.values())})


def result_files() -> pa.Table:
    versions = [*reversed(RESULT_VERSIONS), RESULT_VERSIONS[1]]
    return pa.Table.from_pylist(
        [
            {"file_path": path, "written_at": datetime(2025, 1, day), "body": body}
            for path, day, body in versions
        ]
    )
