"""Sources: typed tables, text files, landing directories and queue records."""

from heatline.sources.kafka import kafka_stream, queue_records
from heatline.sources.tables import (
    READINGS_SCHEMA, read_table, stream_table, table_path,
)
from heatline.sources.text import line_stream, text_scan
