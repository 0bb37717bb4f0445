"""Token ids packed into binary columns as contiguous little-endian unsigned 32-bit integers.

Training jobs memory-map ids in this format, and Spark transfers it many times faster than an
array column.
"""

import numpy as np
import pyarrow as pa

ID_BYTES = 4
_ID_TYPE = "<u4"


def pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of token ids into a single binary value."""
    offsets = ids.offsets.to_numpy()
    values = ids.flatten().to_numpy().astype(_ID_TYPE)
    buffers = [
        None,
        pa.py_buffer((offsets - offsets[0]) * ID_BYTES),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def unpack_token_ids(packed: bytes) -> np.ndarray:
    """Unpack a binary value into an array of token ids."""
    return np.frombuffer(packed, _ID_TYPE)
