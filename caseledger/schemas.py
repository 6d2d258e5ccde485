"""Schema definitions for the source tables and the history table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ACTIVITIES = schema_of(
    id_tramitacao=BIGINT,
    id_processo=BIGINT,
    id_workflow_instancia=BIGINT,
    evento=TEXT,
    data_hora_lan=TIMESTAMP_NTZ,
    ag_data_hora=TIMESTAMP_NTZ,
    prazo_data_inicio=TIMESTAMP_NTZ,
    id_tramitacao_situacao=BIGINT,
    id_tramitacao_motivo=BIGINT,
    id_pessoa_atribuida=BIGINT,
    id_pessoa_solicitante=BIGINT,
    id_pessoa_solicitada=BIGINT,
    cumprido_por=BIGINT,
    cumprido_em=TIMESTAMP_NTZ,
    texto=TEXT,
)
CASES = schema_of(pj=BIGINT, grupo_trabalho=INT)
STATUSES = schema_of(id_tramitacao_situacao=BIGINT, descricao=TEXT)
REASONS = schema_of(id_tramitacao_motivo=BIGINT, descricao=TEXT)

# History columns, in the order downstream consumers expect.
HISTORY = schema_of(
    GrupoTrabalho=INT,
    MenorLancamentoPrincipal=TIMESTAMP_NTZ,
    FatalPrincipal=TIMESTAMP_NTZ,
    ContagemPrincipal=TIMESTAMP_NTZ,
    evento=TEXT,
    ID=BIGINT,
    id_workflow_instancia=BIGINT,
    id_tramitacao=BIGINT,
    id_processo=BIGINT,
    id_tramitacao_situacao=BIGINT,
    id_tramitacao_motivo=BIGINT,
    QtdAgendas=BIGINT,
    MenorDataLancamentoSUB=TIMESTAMP_NTZ,
    MenorContagemSUB=TIMESTAMP_NTZ,
    MenorFatalSUB=TIMESTAMP_NTZ,
    MaiorDataLancamentoSUB=TIMESTAMP_NTZ,
    MaiorContagemSUB=TIMESTAMP_NTZ,
    MaiorFatalSUB=TIMESTAMP_NTZ,
    IdPessoaAtribuida=BIGINT,
    IdPessoaSolicitante=BIGINT,
    IdPessoaSolicitada=BIGINT,
    CumpridoPor=BIGINT,
    cumprido_em=TIMESTAMP_NTZ,
    texto=TEXT,
    situacao=TEXT,
    justificativa=TEXT,
)

STORED_HISTORY = StructType([*schema_of(line_no=BIGINT), *HISTORY])
EXTRACT_ROWS = StructType([*schema_of(line_no=BIGINT, run_id=BIGINT), *HISTORY])
CHANGES = StructType(
    [*schema_of(change_id=BIGINT, op=TEXT, changed_at=TIMESTAMP_NTZ), *ACTIVITIES]
)
CSV_FILES = schema_of(file_id=BIGINT, file_name=TEXT, content=TEXT)
REFRESH_RUNS = schema_of(
    run_id=BIGINT,
    run_date=DATE,
    start_date=DATE,
    exclude_last_days=INT,
    work_groups=ArrayType(INT),
)
ATTACHMENTS = schema_of(
    attachment_id=BIGINT,
    id_tramitacao=BIGINT,
    file_name=TEXT,
    received_at=TimestampType(),
    document_date=DATE,
    fee=DecimalType(12, 2),
    tags=ArrayType(TEXT),
    origin=schema_of(channel=TEXT, page_count=INT),
    digest=BinaryType(),
)
HOLIDAYS = schema_of(
    holiday_id=BIGINT, grupo_trabalho=INT, holiday_date=DATE, descricao=TEXT
)

ACTIVITY_COLUMNS = tuple(ACTIVITIES.names)
HISTORY_COLUMNS = tuple(HISTORY.names)
HISTORY_TEXT_COLUMNS = tuple(
    column.name for column in HISTORY if column.dataType == TEXT
)

# Composite key of a history row, compared with null-safe equality.
HISTORY_KEY = ("id_tramitacao", "id_workflow_instancia")


@dataclass(frozen=True)
class SourceTables:
    """The case system's four tables, independent of the data source."""

    activities: DataFrame
    cases: DataFrame
    statuses: DataFrame
    reasons: DataFrame
