"""Preparation of training text: filtering, de-duplication, tokenisation, packing and archives."""
