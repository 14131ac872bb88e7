"""Data contracts that validate incoming records and report the reasons for rejections."""
