"""Buffer a Python worker's output until its input is consumed, to avoid a deadlock.

Input and output share one socket. If the buffers fill in both directions and a packet is dropped,
a worker blocked on sending never frees space for that packet, and the task can hang indefinitely.
"""

import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa

ArrowTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Output larger than this spills to a temporary file.
_BYTES_IN_MEMORY = 32 * 1024 * 1024


def spool_output(step: ArrowTransform) -> ArrowTransform:
    """Buffer the output of a ``mapInArrow`` function until it has consumed all its input."""
    max_memory_bytes = _BYTES_IN_MEMORY

    def run_buffered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.SpooledTemporaryFile(max_memory_bytes) as spool:
            batch_metadata = [
                (spool.write(batch.serialize()), batch.schema)
                for batch in step(batches)
            ]
            spool.seek(0)
            for size, schema in batch_metadata:
                yield pa.ipc.read_record_batch(spool.read(size), schema)

    return run_buffered
