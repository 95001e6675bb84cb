import pytest
from hypothesis import settings

from fitmill.llm.tables import SCHEMAS
from fitmill.sources.tables import table_path
from tests.llm.corpus import make_df

# Disable Hypothesis deadlines, since Spark competes for resources on the same machine.
settings.register_profile("corpus", deadline=None, database=None, max_examples=200)
settings.load_profile("corpus")


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty_corpus"))
    for table, schema in SCHEMAS.items():
        make_df(spark, [], schema).write.parquet(table_path(folder, table))
    return folder
