"""Check that the README examples run unmodified and that every report is documented."""

import re
import runpy
from pathlib import Path

from rowsieve.plans.index import REPORTS

ROOT = Path(__file__).parents[1]


def test_python_examples(spark, tmp_path, capsys):
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    script = tmp_path / "examples.py"
    script.write_text("".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)))
    script_globals = runpy.run_path(str(script), {"spark": spark})

    assert script_globals["parts"].invalid.first().error in readme
    assert "Data Type not matching order_no" in capsys.readouterr().out


def test_every_report_is_documented():
    report_docs = (ROOT / "docs" / "reports.md").read_text(encoding="utf-8")
    assert re.findall(r"^- \*\*`(\w+)`", report_docs, re.MULTILINE) == list(REPORTS)
