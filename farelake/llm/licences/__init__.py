"""Licence notice detection using a paragraph classifier, with matches verified against templates."""
