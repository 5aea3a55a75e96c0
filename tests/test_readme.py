"""Check that the README examples run as written."""

import re
from pathlib import Path


def test_readme_examples_run(spark, data_dir, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    namespace = {
        "spark": spark,
        "data_dir": data_dir,
        "location": str(tmp_path / "warehouse"),
    }
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    expected_orders_df = namespace["orders"].filter(
        "event_date BETWEEN '2024-01-01' AND '2024-02-01'"
    )
    assert (
        sum(row.orders for row in namespace["result"].collect())
        == expected_orders_df.count()
    )
    assert namespace["summary"].first().partial_match_count == 0
