"""Tests that the README examples run as written."""

import re
from pathlib import Path


def test_readme_examples_run(spark, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    examples = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    assert examples
    exec("\n".join(examples), {"spark": spark, "folder": tmp_path})
