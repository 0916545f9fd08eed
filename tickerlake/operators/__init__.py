"""DataFrame-to-DataFrame transformations.

The data may be heavily skewed towards any symbol, day or group of duplicates. The operators therefore
reduce raw rows with partial aggregation before the shuffle, and use window functions only on partitions
bounded by the calendar or a single provider response, such as one symbol's daily bars. The exceptions are
handled by dedicated helpers in ``joins``, ``runs`` and ``medians``.
"""
