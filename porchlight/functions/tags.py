"""Build and parse the ``name=value`` tags that link a metric point to its run."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, get, lit, substr


def tag_value(name: str, tags: Column | str = "tags") -> Column:
    """Return the value of the first tag prefixed with ``name=``, or null if there is none."""
    prefix = f"{name}="
    first_match = get(F.filter(tags, lambda tag: tag.startswith(prefix)), 0)
    return substr(first_match, lit(len(prefix) + 1))


def run_tags(campaign_id: Column, run_id: Column, run_date: Column) -> Column:
    """Return a run's ``dag_id``, ``run_id`` and ``execution_date`` tags as an array."""
    values = {
        "dag_id": campaign_id,
        "run_id": run_id,
        "execution_date": run_date.cast("string"),
    }
    return array(*(concat(lit(f"{name}="), value) for name, value in values.items()))
