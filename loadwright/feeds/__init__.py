"""Feeds: files in an object store that are checked, staged, emailed or copied to file shares.

`requests` is a table of delivery requests, in which retries appear as exact duplicates.
`objects` is the object store listing, which may contain duplicate entries for an object.
"""
