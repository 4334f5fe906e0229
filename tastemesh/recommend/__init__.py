"""Recommenders. Each takes a `Demand` and returns a ranked list for every requested user and category.

Terminology:

request        a requested user and category; duplicates are scored once (`Demand.wishes`)
depth          the number of results requested
candidate      a business that might be recommended for a request
seen           already rated by the requesting user
user edge      connects a user to a source of candidates: a neighbor, a co-rater or a rated business
item edge      connects that source to a business
heavy user     a user with a very long rating history (`prolific`)
wide business  a business with very many categories (`sprawling_businesses`)
"""
