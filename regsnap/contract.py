"""Schema contract for the registry snapshots.

A contract names the columns every stored record has, which of them a
release must carry, how drifting source headers map onto them, which
field spellings mean "no value", and how archive and member names are
recognised.  Every operator takes the contract as an argument, so a
different registry only needs a different :class:`SchemaContract`.
:data:`DENUE` is the default profile: the Mexican business directory.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Canonical record columns in stored order: 42 taken from the source file,
# then 6 filled by the loader (lineage and the JSON of unrecognised columns).
DENUE_SOURCE_COLUMNS: tuple[str, ...] = (
    "id", "nom_estab", "raz_social", "codigo_act", "nombre_act", "per_ocu",
    "tipo_vial", "nom_vial", "tipo_v_e_1", "nom_v_e_1", "tipo_v_e_2", "nom_v_e_2",
    "tipo_v_e_3", "nom_v_e_3",
    "numero_ext", "letra_ext", "edificio", "edificio_e", "numero_int", "letra_int",
    "tipo_asent", "nomb_asent", "tipocencom", "nom_cencom", "num_local", "cod_postal",
    "cve_ent", "entidad", "cve_mun", "municipio", "cve_loc", "localidad", "ageb", "manzana",
    "telefono", "correoelec", "www",
    "tipounieco", "latitud", "longitud", "fecha_alta", "clee",
)
LINEAGE_COLUMNS: tuple[str, ...] = (
    "snapshot_period", "source_file", "federation", "schema_version", "extraction_ts",
    "raw_extra_json",
)

# Columns a release must carry; a file without them still loads.
DENUE_REQUIRED: tuple[str, ...] = ("id", "nom_estab", "codigo_act", "cve_ent", "entidad")

# Snake-cased source header -> canonical column (looked up once, never chained).
DENUE_ALIASES: dict[str, str] = {
    "codigodeactividad": "codigo_act",
    "codigo_act": "codigo_act",
    "nombre_de_la_actividad": "nombre_act",
    "nombreact": "nombre_act",
    "tipo_v_e1": "tipo_v_e_1",
    "nom_v_e1": "nom_v_e_1",
    "tipo_v_e2": "tipo_v_e_2",
    "nom_v_e2": "nom_v_e_2",
    "tipo_v_e3": "tipo_v_e_3",
    "nom_v_e3": "nom_v_e_3",
    "tipo_de_asentamiento_humano": "tipo_asent",
    "nombre_asentamiento_humano": "nomb_asent",
    "tipocencom": "tipocencom",
    "tipo_cencom": "tipocencom",
    "nom_cen_com": "nom_cencom",
    "nomcencom": "nom_cencom",
    "tipo_unidad_economica": "tipounieco",
    "tipounieco": "tipounieco",
    "correo_e": "correoelec",
    "correo_electronico": "correoelec",
    "cve_municipio": "cve_mun",
    "municipio_delegacion": "municipio",
    "codigo_postal": "cod_postal",
}

# Field spellings read as NULL: the default missing-value list of the
# common dataframe CSV readers, the empty string included.
DEFAULT_NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Archive URL rule: the path must end like .../contenidos/masiva/denue/2015/denue_09_25022015_csv.zip
# (case-insensitive).  The lenient rule also takes a bare year or a year and month as the date.
DENUE_ARCHIVE_PATH_STRICT = r"(?i)/contenidos/masiva/denue/[0-9]{4}/denue_[0-9]{2}(-[0-9]{2})?_[0-9]{8}_csv\.zip$"
DENUE_ARCHIVE_PATH_LENIENT = (
    r"(?i)/contenidos/masiva/denue/[0-9]{4}/denue_[0-9]{2}(-[0-9]{2})?_"
    r"([0-9]{8}|[0-9]{4}|[0-9]{4}_[0-9]{2})_csv\.zip$"
)
# Federation code inside a URL: denue_9_, denue_09_, denue_31-33_ (case-insensitive).
DENUE_FEDERATION_PATTERN = r"(?i)denue_([0-9]{1,2}(-[0-9]{1,2})?)_"
# Folder year of an archive URL.
DENUE_FOLDER_YEAR_PATTERN = r"(?i)/contenidos/masiva/denue/([0-9]{4})/"
# Snapshot period from a file name: the first "20" followed by two digits.
DENUE_PERIOD_PATTERN = r"(20[0-9]{2})"


@dataclass(frozen=True)
class SchemaContract:
    """Columns, aliases and naming rules of one registry."""

    source_columns: tuple[str, ...] = DENUE_SOURCE_COLUMNS
    lineage_columns: tuple[str, ...] = LINEAGE_COLUMNS
    required: tuple[str, ...] = DENUE_REQUIRED
    aliases: dict[str, str] = field(default_factory=lambda: dict(DENUE_ALIASES))
    null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS
    schema_version: str = "v1"
    table_prefix: str = "denue_"
    # data member choice inside an archive
    data_suffix: str = ".csv"
    dictionary_marker: str = "diccionario_de_datos"
    metadata_marker: str = "metadatos_denue"
    metadata_prefix: str = "Identifier:"
    missing_member_error: str = "No DENUE csv file found in zip"
    period_pattern: str = DENUE_PERIOD_PATTERN
    archive_path_strict: str = DENUE_ARCHIVE_PATH_STRICT
    archive_path_lenient: str = DENUE_ARCHIVE_PATH_LENIENT
    federation_pattern: str = DENUE_FEDERATION_PATTERN
    folder_year_pattern: str = DENUE_FOLDER_YEAR_PATTERN
    count_badge_id: str = "badge_denue"
    # the badge counts two links that are not archives
    badge_offset: int = 2
    encoding: str = "ISO-8859-1"

    @property
    def columns(self) -> tuple[str, ...]:
        """All 48 stored columns in order."""
        return self.source_columns + self.lineage_columns

    def archive_path_pattern(self, mode: str = "strict") -> str:
        mode = mode.strip().lower()
        if mode == "strict":
            return self.archive_path_strict
        if mode == "lenient":
            return self.archive_path_lenient
        raise ValueError(f"Unknown archive filter mode: {mode}")


DENUE = SchemaContract()
