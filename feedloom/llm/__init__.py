"""Operators that turn crawled text and chats into training data for language models."""
