"""Keep replicas of the source database in sync using its change data capture (CDC) feed.

Delivery is at-least-once and out of order. Regardless of arrival order, each key reflects its
valid change with the highest ``change_seq``.
"""
