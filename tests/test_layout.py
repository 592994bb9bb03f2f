"""The library stands on its own: nothing in it depends on files outside it."""

import ast
import os

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _imports(path):
    tree = ast.parse(open(path, encoding="utf-8").read())
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            yield from (a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            yield node.module


def test_every_reference_sql_file_loads():
    from murmur import reference_sql

    for name in reference_sql.names():
        text = reference_sql.load(name)
        assert "${" not in text and text.strip()


def test_library_names_no_data_folder():
    for base, _, files in os.walk(os.path.join(ROOT, "murmur")):
        for f in files:
            if f.endswith((".py", ".sql")):
                text = open(os.path.join(base, f), encoding="utf-8").read()
                assert "testdata" not in text and "sf0." not in text, f
