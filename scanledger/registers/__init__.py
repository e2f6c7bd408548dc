"""Registers built from landed files and chats: appeals, tickets, re-shoots and more."""
