"""I/O utilities: table schemas, CSV, keyed tables, directory trees and small files."""
