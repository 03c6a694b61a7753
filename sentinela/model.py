"""The adverse-event data model: the wide extract and its five entity tables.

The extract is one wide table of nullable text columns.  The model splits it
into five entity tables that share the notification number.  Declared types
follow the model's DDL: columns named ``dt_*`` are dates, three counts are
integers, everything else is text.
"""

from __future__ import annotations

KEY = "nu_notificacao"

# Columns of the raw extract, in the order the register delivers them.
EXTRACT_COLUMNS = [
    "nu_notificacao", "dt_notificacao", "dt_recebimento_notificacao",
    "ds_situacao_notificacao", "dt_desfecho", "ds_atendimento_medico",
    "dt_investigacao", "ds_evolucao_caso", "ds_evento_adverso", "ds_casualidade",
    "ds_conduta", "ds_diagnostico", "dt_encerramento", "ds_encerramento_grave",
    "ds_tipo_encerramento", "ds_class_gravidade_ea", "ds_reacao_ea",
    "ds_dia_duracao_ea", "ds_sexo", "nu_mes_gestante", "ds_mulher_amamentando",
    "ds_profissional_seguranca", "ds_estrangeiro", "st_comunidade_tradicional",
    "ds_raca_cor_mae", "ds_gestante", "nu_idade", "ds_raca_cor",
    "ds_profissional_saude", "ds_doencas_pre_existentes", "ds_nome_fabricante",
    "ds_estrategia_imuno", "dt_aplicacao_imuno", "ds_relacao_imuno",
    "ds_lote_imuno", "ds_dose_imuno", "ds_imuno", "co_imuno",
    "ds_medicamento_uso", "ds_relacao_medicamento", "ds_medicamento",
    "no_estado", "no_municipio", "no_mun_notificacao", "no_estado_notificacao",
    "ds_tipo_atendimento", "co_municipio", "ds_observacao",
]

# Entity tables: name -> columns after the key, in table order.
ENTITIES: dict[str, list[str]] = {
    "evento": [
        "dt_notificacao", "dt_recebimento_notificacao", "ds_situacao_notificacao",
        "dt_desfecho", "ds_atendimento_medico", "dt_investigacao",
        "ds_evolucao_caso", "ds_evento_adverso", "ds_casualidade", "ds_conduta",
        "ds_diagnostico", "dt_encerramento", "ds_encerramento_grave",
        "ds_tipo_encerramento", "ds_class_gravidade_ea", "ds_reacao_ea",
        "ds_dia_duracao_ea",
    ],
    "vacina": [
        "ds_nome_fabricante", "ds_estrategia_imuno", "dt_aplicacao_imuno",
        "ds_relacao_imuno", "ds_lote_imuno", "ds_dose_imuno", "ds_imuno",
        "co_imuno",
    ],
    "medicamento": ["ds_medicamento_uso", "ds_relacao_medicamento", "ds_medicamento"],
    "paciente": [
        "ds_sexo", "nu_mes_gestante", "ds_mulher_amamentando",
        "ds_profissional_seguranca", "ds_estrangeiro", "st_comunidade_tradicional",
        "ds_raca_cor_mae", "ds_gestante", "nu_idade", "ds_raca_cor",
        "ds_profissional_saude", "ds_doencas_pre_existentes",
    ],
    "localidade": [
        "no_estado", "no_municipio", "no_mun_notificacao", "no_estado_notificacao",
        "ds_tipo_atendimento",
    ],
}

ENTITY_NAMES = list(ENTITIES)

# Declared relation of each child entity to evento.
CARDINALITY = {"vacina": "1:N", "medicamento": "1:N", "paciente": "1:1", "localidade": "1:1"}

# Counts that the extract holds as text; cleaning leaves them alone.
INTEGER_COLUMNS = ["ds_dia_duracao_ea", "nu_mes_gestante", "nu_idade"]


def entity_columns(entity: str) -> list[str]:
    """Key plus the entity's own columns, in table order."""
    return [KEY, *ENTITIES[entity]]


def declared_type(column: str) -> str:
    """The model's SQL type for a column: date, int or string."""
    if column.startswith("dt_"):
        return "date"
    if column in INTEGER_COLUMNS:
        return "int"
    return "string"


def entity_ddl(entity: str) -> str:
    """Column list for CREATE TABLE, with the declared types."""
    return ", ".join(f"{c} {declared_type(c).upper()}" for c in entity_columns(entity))
